"""Generated inputs: Spark expressions agree with plain Python statements of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamledger.functions.health import health_status
from streamledger.functions.times import time_of_day_text


def python_status(confirmed, stored):
    diff = confirmed - stored
    if diff == 0 and confirmed > 0:
        return "IN_SYNC"
    if diff > 0:
        return "LAG"
    if -diff <= 20 and diff < 0:
        return "SINK_AHEAD"
    if diff < -20:
        return "GHOST_DATA"
    return "WAITING"


def python_time_of_day(text):
    if text is None:
        return None
    return text.split("T")[1].split(".")[0] if "T" in text else text


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=300))
def test_status_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "c long, s long")
    got = [r.st for r in df.select(health_status("c", "s").alias("st")).collect()]
    assert got == [python_status(c, s) for c, s in pairs]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="T.:0129ab \n", max_size=12)), min_size=1, max_size=300))
def test_time_of_day_matches_split_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(time_of_day_text("t").alias("x")).collect()]
    assert got == [python_time_of_day(t) for t in texts]
