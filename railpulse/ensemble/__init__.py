"""The three-member delay ensemble: MLlib regressors weighted by validation R²."""
from railpulse.ensemble.training import TrainingResult, fit_delay_ensemble, prepare_training_frame

__all__ = ["TrainingResult", "fit_delay_ensemble", "prepare_training_frame"]
