"""Default parameters of the regional delay service.

Every operator takes these as arguments; the values here are the defaults the service was
tuned with and may be replaced per region.
"""

from __future__ import annotations

# Weight of each provider's reading when readings are fused (any other provider: OTHER_PROVIDER_WEIGHT).
PROVIDER_WEIGHTS = {"iris": 0.7, "v6": 0.2, "vbb": 0.1}
OTHER_PROVIDER_WEIGHT = 0.1

# Departure-board providers: the primary one, then its backup.
PRIMARY_PROVIDER = "v6"
BACKUP_PROVIDER = "vbb"

# Peak hours: 7-9 and 16-18, both ends included.
PEAK_RANGES = ((7, 9), (16, 18))

# Substrings of the lower-cased direction that mark a journey through the Cologne bottleneck.
BOTTLENECK_KEYWORDS = ("köln", "cologne")

# Distance used when no route entry matches, in km.
DEFAULT_DISTANCE_KM = 50.0

# Station-name corrections: answered name to corrected name, then (query, substring) rules.
NAME_ALIASES = {"Bingen(Rhein) Hbf": "Bochum Hbf", "Bingen Hbf": "Bochum Hbf"}
NAME_RULES = (("Bochum Hbf", "Bingen"),)

# Route-label rules (city_a, city_b, km); the first rule naming both cities wins.
ROUTE_LABEL_RULES = (("Cologne", "Düsseldorf", 40.0), ("Cologne", "Dortmund", 70.0), ("Essen", "Bochum", 15.0))

# Zone influence and interaction decay lengths, km.
INFLUENCE_SIGMA_KM = 50.0
INTERACTION_SIGMA_KM = 30.0
EARTH_RADIUS_KM = 6371.0

# Cache time-to-live and the streaming watermark.
CACHE_TTL = "5 minutes"
WATERMARK = "10 minutes"

# Forecast error band half-width (minutes) and action thresholds.
BAND_MAE = 3.35
HOLD_ABOVE = 10.0
MONITOR_ABOVE = 5.0

# z-values of the supported confidence levels; any other level uses DEFAULT_Z.
Z_VALUES = {0.68: 1.0, 0.95: 1.96, 0.99: 2.58}
DEFAULT_Z = 1.96

# On-time threshold for punctuality figures, minutes.
ON_TIME_MINUTES = 5.0
