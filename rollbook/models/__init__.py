"""Survey statistics beyond point estimates: variance, calibration and fitted models."""
