"""Training, stacking and tuning the classifiers."""

__all__ = []
