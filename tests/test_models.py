"""Learned scores on traffic made up for the test, where the right answer is known."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from logtide.operators.cdn import traffic_anomalies
from logtide.operators.models import anomalous_principals, bot_scores, client_features, request_forecast


def test_bot_scores_separate_machines_from_people(spark):
    rows = []
    for i in range(60):
        bot = i % 2 == 0
        agent = "examplebot/1.0" if bot and i % 10 else "Mozilla/5.0"  # a tenth of the machines pretend
        for n in range(20):
            rows.append((f"192.0.2.{i}", "h", f"/p{n if bot else n % 3}", 404 if bot and n % 2 else 200, "HEAD" if bot else "GET",
                         "-", dt.date(2024, 2, 1), f"{2 if bot else 14:02d}:{n:02d}:00", agent))
    table = spark.createDataFrame(rows, "requestip string, host string, uri string, status int, method string,"
                                        " querystring string, date date, time string, useragent string")
    scores = {r.requestip: r for r in bot_scores(table).collect()}
    assert len(scores) == 60
    assert all(r.is_bot == (int(ip.split(".")[-1]) % 2 == 0) for ip, r in scores.items())
    one_kind = bot_scores(table.where("useragent like 'Mozilla%' and method = 'GET'")).collect()
    assert {r.bot_score for r in one_kind} == {None}


def test_new_identities_are_scored_too(spark):
    rows = [(f"arn:{who}", f"{day:02d}", n) for who in "abcd" for day in range(1, 6) for n in range(3)]
    rows += [("arn:new", "05", n) for n in range(3000)]
    table = spark.createDataFrame(rows, "arn string, day string, n int").select(
        F.struct("arn").alias("useridentity"), F.lit("2024").alias("year"), F.lit("02").alias("month"), "day",
        F.lit("s").alias("eventsource"), F.concat(F.lit("Call"), "n").alias("eventname"), F.lit(None).cast("string").alias("errorcode"),
        F.lit("192.0.2.1").alias("sourceipaddress"), F.lit("r").alias("awsregion"), F.lit("true").alias("readonly"))
    scores = anomalous_principals(table).collect()
    assert len(scores) == 21
    assert max(scores, key=lambda r: r.score).principal == "arn:new"


def hourly(spark, counts):
    """Rows of one host: ``counts[i]`` requests in hour i from 1 February on."""
    start = dt.datetime(2024, 2, 1)
    hours = [(start + dt.timedelta(hours=i), n) for i, n in enumerate(counts)]
    rows = [("h", f"{t:%Y}", f"{t:%m}", f"{t:%d}", f"{t:%H}", n) for t, n in hours]
    return spark.createDataFrame(rows, "host string, year string, month string, day string, hour string, n int").select(
        "host", "year", "month", "day", "hour", F.explode(F.expr("sequence(1, n)")).alias("i"))


def test_forecast_repeats_a_daily_pattern(spark):
    forecast = request_forecast(hourly(spark, [40 if i % 24 == 12 else 10 for i in range(24 * 14)]))
    by_hour = {r.h: r.requests for r in forecast.select(F.hour("forecast_hour").alias("h"), "requests").collect()}
    assert len(by_hour) == 24
    assert abs(by_hour[12] - 40) < 1 and abs(by_hour[3] - 10) < 1


def test_equal_hours_have_no_deviation(spark):
    assert traffic_anomalies(hourly(spark, [7] * 24 + [8])).count() == 0
    assert traffic_anomalies(hourly(spark, [7, 8] * 12 + [30])).count() == 1


LOCAL_ZONE = """
from logtide.session import build_session
from logtide.operators.cdn import hour_range, hourly_counts
spark = build_session("local[1]", "zone", **{"spark.driver.memory": "1g", "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York"})
rows = spark.createDataFrame([("h", "2024", "02", "01", "00")], "host string, year string, month string, day string, hour string")
print("RANGE", hour_range(hourly_counts(rows))[0].isoformat())
"""


def test_hour_ranges_ignore_the_machines_time_zone():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", LOCAL_ZONE], cwd=root, capture_output=True, text=True, timeout=120,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root})
    assert "RANGE 2024-02-01T00:00:00+00:00" in run.stdout, run.stderr[-2000:]


def test_different_pages_of_a_client_are_counted_exactly(spark):
    # Made-up requests: one client asks for 5,000 pages once each, another for one page.
    rows = spark.range(5001).selectExpr(
        "if(id < 5000, '192.0.2.1', '192.0.2.2') as requestip", "'a.test' as host", "concat('/', id) as uri", "200 as status",
        "'GET' as method", "'-' as querystring", "'2024-03-01' as date", "'10:00:00' as time", "'Browser' as useragent")
    found = {r.requestip: r.uri_diversity for r in client_features(rows).collect()}
    assert found == {"192.0.2.1": 1.0, "192.0.2.2": 1.0}
