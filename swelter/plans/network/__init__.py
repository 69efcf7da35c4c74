"""Spatial analyses of the sensor network: neighbours, grids, regions and calibration."""
