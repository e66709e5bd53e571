"""Small hand-made source tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from termsight.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from termsight.sources.tables import SourceTables

D = dt.date

# A calendar of regular terms around the default as_of date, plus odd terms.
CALENDAR = [
    (101, "B16Q", "Fall 2016", D(2016, 8, 29), D(2016, 12, 16)),
    (102, "B17C", "Spring 2017", D(2017, 1, 16), D(2017, 5, 5)),
    (103, "B22C", "Spring 2022", D(2022, 1, 17), D(2022, 5, 6)),
    (104, "B22M", "Summer 2022", D(2022, 6, 6), D(2022, 8, 12)),
    (105, "B22Q", "Fall 2022", D(2022, 8, 29), D(2022, 12, 16)),
    (106, "B23C", "Spring 2023", D(2023, 1, 16), D(2023, 5, 5)),
    (107, "B23Q", "Fall 2023", D(2023, 8, 26), D(2023, 12, 15)),
    (201, "B23R", "Fall 8WK 2023", D(2023, 10, 16), D(2023, 12, 15)),
    (202, "B23F", "Flx Fall 2023", D(2023, 8, 28), D(2023, 12, 15)),
    (203, "B23T", "Qtr Fall 2023", D(2023, 8, 28), D(2023, 12, 15)),
    (0, "0000", "No Term", None, None),
]

GLOSSARY = [
    (0, None, "None"),
    (2101, "ethnicity", "White"),
    (3301, "load_status", "Full Time"),
    (3302, "load_status", "Part Time"),
]


def sources(spark: SparkSession, **rows: list[tuple]) -> SourceTables:
    """Source tables from row lists; the calendar and glossary above by default, other tables empty."""
    defaults = {"term_calendar": CALENDAR, "glossary": GLOSSARY}
    frames = {}
    for name in SOURCE_TABLES:
        data = rows.get(name, defaults.get(name, []))
        frames[name] = spark.createDataFrame(data, SOURCE_SCHEMAS[name])
    return SourceTables(spark, None, frames)
