"""Personal data found by fixed patterns, and by the words that tend to stand before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.common import SPACES, text_or_empty, with_row_id
from railpulse.session import checkpoint_root

#: What each kind looks like. Repetitions are possessive, so that long runs take neither stack nor
#: repeated attempts, and a match begins where a run does or where the last match has ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A text without this has no match of the kind.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}

#: Words with a digit or an at sign may be identifiers that no pattern knows.
CANDIDATE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"

#: Rounds of learning cue words from known values, and values from cue words.
ROUNDS = 2

#: A cue word needs so many different known values of a kind, and so large a share of
#: all that follows it and is known, be it as another kind or as harmless.
LEAST_VALUES = 5
LEAST_SHARE = 0.8

#: Shorter words are not taken for identifiers by their cue alone.
LEAST_LENGTH = 6

OTHER = "other"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches from left to right, each with the length of the gap before it and its last word."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def described(value: Column, i: Column) -> Column:
        gap = F.get(gaps, i)
        cue = F.substring_index(F.rtrim(F.regexp_replace(F.right(gap, F.lit(100)), SPACES, " ")), " ", -1)
        return F.struct(F.lit(kind).alias("kind"), i.alias("number"), F.length(gap).alias("gap"), value.alias("value"), F.lower(cue).alias("cue"))

    return F.transform(found, described)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.try_cast("int"))
    summed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(F.filter(summed, lambda d: d.isNotNull()), F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match keeps the numeric rules of its kind."""
    small = F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    n_digits = F.length(_digits(value))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(n_digits.between(12, 19), _passes_luhn(value)).otherwise(False))
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def _placed(docs: DataFrame) -> DataFrame:
    """One row per match that keeps its rules, with its place in code points."""
    found = docs.select("row", F.explode("found").alias("m")).select("row", "m.*")
    in_order = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(in_order).cast("int")
    placed = found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return placed.where(_holds(F.col("kind"), F.col("value"))).select("row", "kind", "start", "end", "value", "cue")


def _apart(placed: DataFrame) -> DataFrame:
    """Drop words without a known kind that overlap a match of one."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    known = F.col("kind") != OTHER
    ended = F.max(F.when(known, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(known, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(begins, F.col("end")) >= F.col("end"))
    return placed.withColumn("clear", known | clear).where("clear").drop("clear")


def _with_harmless(links: DataFrame) -> DataFrame:
    """Mark the words that look like what other cues have before them, where those rarely introduce known values.

    Words look alike if they differ only in which digits and letters they have. One is harmless
    after a cue if words like it follow such other cues at least as often as this one. So dates
    are harmless, but not numbers in a notation that hardly occurs elsewhere.
    """
    known = F.col("kind").isNotNull()
    look = F.when(~known, F.xxhash64(F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), r"\p{L}", "a")))
    links = links.withColumn("look", look)
    plain = links.groupBy("cue").agg((F.count_if(known) <= (1 - LEAST_SHARE) * F.count("*")).alias("plain"))
    per_cue = links.where("look is not null").groupBy("cue", "look").agg(F.count("*").alias("own")).join(plain, "cue")
    per_cue = per_cue.withColumn("elsewhere", F.when(F.col("plain"), F.col("own")).otherwise(0))
    looks = per_cue.groupBy("look").agg(F.sum("elsewhere").alias("all_plain"))
    harmless = per_cue.join(looks, "look").where("all_plain - elsewhere >= own").select("cue", "look", F.lit(True).alias("harmless"))
    return links.join(harmless, ["cue", "look"], "left").select("cue", "value", "kind", F.coalesce("harmless", F.lit(False)).alias("harmless"))


def learnt_cues(placed: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Words that nearly always stand before one kind of value, as ``cue`` and ``cue_kind``.

    Cue words and values form a graph. In each round a cue is scored by the share of its values
    that are known to be of one kind, among those known to be of any kind or harmless. The
    values of the cues that pass become known themselves, so that they count for other cues in
    the next round.
    """
    links = placed.where("cue != ''").groupBy("cue", "value").agg(F.min(F.when(F.col("kind") != OTHER, F.col("kind"))).alias("kind"))
    links = _with_harmless(links.checkpoint()).checkpoint()
    for _ in range(rounds):
        per_kind = [F.struct(F.count_if(F.col("kind") == kind).alias("n"), F.lit(kind).alias("kind")) for kind in PATTERNS]
        scored = links.groupBy("cue").agg(F.count_if(F.col("kind").isNotNull() | F.col("harmless")).alias("total"), F.greatest(*per_kind).alias("best"))
        cues = scored.where((F.col("best.n") >= LEAST_VALUES) & (F.col("best.n") >= LEAST_SHARE * F.col("total"))).select("cue", F.col("best.kind").alias("cue_kind"))
        found = links.where("kind is null").join(cues, "cue").groupBy("value").agg(F.min("cue_kind").alias("new_kind"))
        links = links.join(found, "value", "left").select("cue", "value", F.coalesce("kind", "new_kind").alias("kind"), "harmless").checkpoint()
    return cues


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then in the order of the kinds, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers, and what is introduced like them.

    The values that the fixed patterns find are the seeds. Words that nearly always stand before
    values of one kind are learnt from them over all documents, and other words with a digit or
    an at sign that follow such a word are taken for the same kind, where they overlap no seed.

    Returns one row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the matches of the
    fixed patterns; ``base_sha256``, a digest of their places; and ``spans``, the places of everything
    found, as ``kind:start:end`` in code points with an exclusive end. Missing and empty texts have
    none, and rows that share an identifier are searched one by one.
    """
    checkpoint_root(docs.sparkSession)
    text = text_or_empty(text_col)
    searched = [F.when(F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9]"), _matches(text, kind, PATTERNS[kind])) for kind, needed in NEEDED.items()]
    others = F.when(text.rlike("[0-9@]"), _matches(text, OTHER, CANDIDATE))
    found = F.flatten(F.array_compact(F.array(*searched, others)))
    rows = with_row_id(docs.select(F.col(id_col).alias("doc_id"), found.alias("found")))

    placed = _apart(_placed(rows)).checkpoint()
    cues = learnt_cues(placed)
    added = placed.where((F.col("kind") == OTHER) & (F.length("value") >= LEAST_LENGTH)).join(cues, "cue").select("row", F.col("cue_kind").alias("kind"), "start", "end", F.lit(False).alias("base"))
    spans = placed.where(F.col("kind") != OTHER).select("row", "kind", "start", "end", F.lit(True).alias("base")).union(added)
    rank = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in PATTERNS]
    by_row = spans.groupBy("row").agg(*counts, F.collect_list(F.when(F.col("base"), span)).alias("base"), F.collect_list(span).alias("all"))
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.coalesce(_listed(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("all")), F.lit("")).alias("spans"),
    )
