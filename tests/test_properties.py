"""Properties of the point-in-time features, checked on generated course histories."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termsight.plans import features as FT

TERMS = ["B16Q", "B17C", "B17Q", "B18C", "B18Q", "B19C"]
COURSES = ["MATH1314", "ENGL1301", "HIST1301", None]
GRADES = ["A", "W", "B", None, "w"]

rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(TERMS), st.sampled_from(COURSES), st.sampled_from(GRADES),
              st.one_of(st.none(), st.sampled_from([0.0, 3.0, 4.0]))),
    min_size=1,
    max_size=25,
)

SCHEMA = "student_id long, term_code string, dept string, num string, section string, credits double, " \
    "grade string, age int, is_full_time int"


def _rows(spark, rows):
    data = [
        (s, t, c[:4] if c else None, c[4:] if c else None, "NT1", cr, g, 20, 1) for s, t, c, g, cr in rows
    ]
    df = spark.createDataFrame(data, SCHEMA).withColumnRenamed("dept", "department").withColumnRenamed("num", "course_number")
    return FT.course_rows(df)


def _features(spark, rows):
    out = FT.course_features(_rows(spark, rows)).collect()
    return {(r["student_id"], r["term_code"]): r.asDict() for r in out}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.sampled_from(TERMS[1:]))
def test_later_terms_never_change_earlier_features(spark, rows, cut):
    full = _features(spark, rows)
    earlier = _features(spark, [r for r in rows if r[1] <= cut])
    for key, value in earlier.items():
        assert full[key] == value


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_rates_stay_in_unit_interval_and_ignore_row_order(spark, rows):
    forward = _features(spark, rows)
    backward = _features(spark, list(reversed(rows)))
    assert forward == backward
    for value in forward.values():
        for name in ("repeat_rate", "plain_repeat_share", "prior_drop_rate"):
            if value[name] is not None:
                assert 0.0 <= value[name] <= 1.0
        assert value["plain_repeat_share"] <= 1.0
