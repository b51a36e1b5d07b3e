"""Properties of totals and profiles on generated readings.

Readings are drawn from a few homes (one of them with a null id) over three
hours, with values of up to 6 decimals, negative ones included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.operators import models as M
from kilowatch.operators import profiles as P
from kilowatch.operators import totals as T

READING_DDL = ("event_id bigint, ts timestamp, entity_pos int, attr_pos int, entity_id string, "
               "entity_type string, attr_name string, attr_type string, value decimal(18,6)")
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

reading = st.tuples(
    st.integers(0, 3 * 3600 - 1),
    st.sampled_from(["h1", "h2", "H1", None]),
    st.sampled_from(["home", "Home "]),
    st.decimals(min_value=Decimal("-50"), max_value=Decimal("50"), places=6,
                allow_nan=False, allow_infinity=False),
)
readings_lists = st.lists(reading, min_size=1, max_size=40)
SETTINGS = dict(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(i, START + dt.timedelta(seconds=s), 0, 0, e, t, "power", "float", v)
            for i, (s, e, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, READING_DDL)


def as_map(df, cols=("scope", "entity_id", "entity_type", "slot")):
    return {tuple(r[c] for c in cols): (r.baseline, r.updated_at) for r in df.collect()}


@settings(**SETTINGS)
@given(rows=readings_lists)
def test_global_total_is_sum_of_entities(spark, rows):
    totals = T.total_two_level(frame(spark, rows)).collect()
    glob, ent = {}, {}
    for r in totals:
        target = glob if r.scope == "global" else ent
        target[r.window_start] = target.get(r.window_start, 0) + r.total
    assert glob == ent
    assert sum(r.n_readings for r in totals if r.scope == "global") == len(rows)


@settings(**SETTINGS)
@given(rows=readings_lists, cut=st.integers(0, 3 * 60))
def test_fitting_in_pieces_equals_fitting_at_once(spark, rows, cut):
    totals = T.total_two_level(frame(spark, rows))
    at = F.lit(START + dt.timedelta(minutes=cut))
    early = totals.where(F.col("window_start") < at)
    late = totals.where(F.col("window_start") >= at)
    assert as_map(P.update(P.fit(early), late)) == as_map(P.fit(totals))


@settings(**SETTINGS)
@given(rows=readings_lists, parts=st.integers(1, 7))
def test_row_order_and_partitioning_do_not_matter(spark, rows, parts):
    df = frame(spark, rows)
    shuffled = frame(spark, list(reversed(rows))).repartition(parts)
    assert as_map(P.fit(T.total_two_level(shuffled))) == as_map(P.fit(T.total_two_level(df)))


@settings(**SETTINGS)
@given(rows=readings_lists)
def test_model_lines_keep_the_dense_baselines(spark, rows):
    dense = P.densify(P.fit(T.total_two_level(frame(spark, rows))))
    lines = (M.to_lines(dense)
             .select(F.concat(F.lit("/models/"), F.col("file_key")).alias("file_path"),
                     "line_no", "line"))
    back = {(r.scope, r.entity_id, r.entity_type, r.slot): r.baseline for r in M.load(lines).collect()}

    def text(v):
        return "null" if v is None else v

    want = {(r.scope, text(r.entity_id) if r.scope == "entity" else None,
             text(r.entity_type) if r.scope == "entity" else None, r.slot): r.baseline
            for r in dense.collect()}
    assert back == want
