"""Names, thresholds and parameters shared by the jobs.

Everything here is a default: the operators take these as keyword arguments so
a user can run the same job with other sensors, limits or calendars.
"""

# Measurement columns of the consolidated derived table, in table order.
DERIVED_MEASUREMENTS = [
    "SOLAR_ZENITHAL_ANGLE",
    "PRESSURE",
    "LOCAL_RELATIVE_HUMIDITY",
    "HUMIDITY_LOCAL_TEMP",
    "SURFACE_TEMPERATURE",
    "UPWARD_LW_IRRADIANCE",
    "DOWNWARD_LW_IRRADIANCE",
    "HORIZONTAL_WIND_SPEED",
    "WIND_DIRECTION",
]

# Radiation channels: eight sky-facing (top) and eight horizon-facing (lateral).
RDS_TOP = [f"RDS_TOP_{i}" for i in range(1, 9)]
RDS_LAT = [f"RDS_LAT_{i}" for i in range(1, 9)]
RDS_CHANNELS = RDS_TOP + RDS_LAT
ATS_TEMPS = ["ATS_LOCAL_TEMP1", "ATS_LOCAL_TEMP2", "ATS_LOCAL_TEMP3"]

# Columns each sensor product must carry (header names, in their expected order).
# TIRS needs SCLK plus at least one of its three measurements.
REQUIRED_COLUMNS = {
    "ANCILLARY": ["SCLK", "LTST", "SOLAR_ZENITHAL_ANGLE"],
    "PS": ["SCLK", "PRESSURE"],
    "RHS": ["SCLK", "LOCAL_RELATIVE_HUMIDITY", "HUMIDITY_LOCAL_TEMP"],
    "TIRS": ["SCLK", "SURFACE_TEMPERATURE", "UPWARD_LW_IRRADIANCE", "DOWNWARD_LW_IRRADIANCE"],
    "WS": ["SCLK", "HORIZONTAL_WIND_SPEED", "WIND_DIRECTION"],
    "ATS": ["SCLK", "LMST", "ATS_LOCAL_TEMP1"],
    "RDS": ["SCLK", "LMST"],
}
TIRS_MEASUREMENTS = ["SURFACE_TEMPERATURE", "UPWARD_LW_IRRADIANCE", "DOWNWARD_LW_IRRADIANCE"]

# Companion sensors attached to each anchor product.
DERIVED_COMPANIONS = ["PS", "RHS", "TIRS", "WS"]
CALIBRATED_COMPANIONS = ["RDS"]

# Sentinel written by the wind product for a missing reading.
MISSING_SENTINEL = 999999999.0

KELVIN_OFFSET = 273.15

# Plausibility limits used by the reports.
PRESSURE_DAILY_MEAN_LIMIT = 1500.0
PRESSURE_READING_LIMIT = 2000.0
POSITIVE_FLOOR = 0.1

# Sampling seed and caps.
SEED = 42
DERIVED_SAMPLE_ROWS = 2_000_000
TEMPERATURE_SEASON_CAP = 200_000
HUMIDITY_SEASON_CAP = 150_000
RADIATION_SAMPLE_CAP = 250_000
PROFILE_SAMPLE_CAP = 5_000

# Sol ranges of the single-season reports (closed intervals).
SECOND_WINTER = (1183, 1336)
FIRST_SUMMER = (194, 372)

# The campaign sol drawn in the single-sol profile.
PROFILE_SOL = 75

# Candidate sols of the coverage report, in report order.
COVERAGE_CANDIDATES = [2, 1, 3, 0, 4, 5, 6, 7, 8, 37, 41, 45, 47, 51, 53, 57, 61, 63, 67, 75]

# Bins and grid sizes of the distribution reports.
HISTOGRAM_BINS = 100
DENSITY_POINTS = 100
HISTOGRAM_DENSITY_POINTS = 200
WIND_SECTORS = 16
WIND_SPEED_CLASSES = 6

# Local solar time strings are parsed onto this date.
TIME_OF_DAY_DATE = (1900, 1, 1)

# Deliveries from this time on count as new.
NEW_DELIVERIES_SINCE = "2026-01-01 00:00:00"
