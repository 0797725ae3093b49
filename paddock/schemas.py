"""Column lists and Spark schemas of the stored and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

RACE_KEY = ["Series", "Season", "Round"]
ENTRY_KEY = RACE_KEY + ["DriverID"]

RESULTS_COLUMNS = [
    "Series", "Season", "Round", "CircuitID", "Position", "Points", "DriverID", "Code",
    "PermanentNumber", "GivenName", "FamilyName", "DateOfBirth", "Nationality",
    "ConstructorName", "ConstructorNationality", "Grid", "Laps", "Status", "Time",
    "FastestLapTime", "FastestLapLap", "AverageSpeed",
]

RESULTS_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in {"Series", "Season", "Round", "Position", "PermanentNumber", "Grid", "Laps"}
                  else T.DoubleType() if c == "Points" else T.StringType())
    for c in RESULTS_COLUMNS
])

QUALIFYING_COLUMNS = [
    "Series", "Season", "Round", "CircuitID", "Position", "DriverID", "Code", "PermanentNumber",
    "GivenName", "FamilyName", "DateOfBirth", "Nationality", "ConstructorID", "ConstructorName",
    "ConstructorNationality", "Q1", "Q2", "Q3",
]

QUALIFYING_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in {"Series", "Season", "Round", "Position", "PermanentNumber"} else T.StringType())
    for c in QUALIFYING_COLUMNS
])

PITSTOP_COLUMNS = ["series", "season", "round", "circuitId", "driverId", "stop", "lap", "duration"]

PITSTOP_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in {"series", "season", "round", "stop", "lap"} else T.StringType())
    for c in PITSTOP_COLUMNS
])

# The ten season-to-date form flags, in stored order.
FLAG_COLUMNS = [
    "WonLastRace", "WonLast2Races", "WonLast3Races", "WonLast4Races", "WonLast5Races",
    "WonLast6Races", "WonLast7Races", "WonLast10Races", "Top3Last5Races", "Top5Last10Races",
]

HISTORY_COLUMNS = [
    "Series", "Season", "Round", "CircuitID", "country", "ConstructorName", "constructorId",
    "ConstructorNationality", "DriverID", "DriverName", "DriverNationality", "Nationality",
    "Position", "Points", "Grid", "Status", "AverageSpeed", "DifferenceGridPosition",
] + FLAG_COLUMNS

# Model inputs: numeric block then categorical block.
NUMERIC_FEATURES = ["Grid", "AverageSpeed", "DifferenceGridPosition"] + FLAG_COLUMNS
CATEGORICAL_FEATURES = [
    "CircuitID", "country", "ConstructorName", "constructorId", "ConstructorNationality",
    "DriverID", "DriverName", "DriverNationality", "Nationality", "Status",
]

TRAINING_COLUMNS = [
    "Series", "Season", "Round", "CircuitID", "country", "ConstructorName", "constructorId",
    "ConstructorNationality", "DriverID", "DriverName", "DriverNationality", "Nationality",
    "Grid", "Status", "DifferenceGridPosition",
] + FLAG_COLUMNS + ["AverageSpeed", "win"]

# The 23 model inputs in table order (everything between the race key and the label).
MODEL_INPUTS = [c for c in TRAINING_COLUMNS if c not in ("Series", "Season", "Round", "win")]
