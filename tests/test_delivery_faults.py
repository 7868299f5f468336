"""Cases where repeated, malformed or older deliveries must not change what is published."""

from pyspark.sql import functions as F

from gridgap.plans import feed, inputs
from gridgap.plans.analytics import mart_ev_growth_trends
from gridgap.session import new_work_dir
from gridgap.sinks.publish import read_current
from gridgap.sources.population import validate_payloads


def test_growth_trends_have_one_row_per_state_and_year(spark, odd):
    trends = mart_ev_growth_trends(spark, odd)
    assert trends.groupBy("state_fips", "year").count().where("count > 1").count() == 0


def test_an_older_snapshot_can_be_published_again(spark, sf0001):
    records = inputs.station_records(spark, sf0001)
    tokens = [r[0] for r in records.select("feed_token").distinct().orderBy("feed_token").collect()]
    root = new_work_dir(spark, "warehouse")
    sizes = {}
    for token in (tokens[0], tokens[-1], tokens[0]):
        feed.publish_snapshot(records, root, token)
        sizes.setdefault(token, []).append(read_current(spark, root, feed.RAW_STATIONS).count())
    assert sizes[tokens[0]][0] == sizes[tokens[0]][1] != sizes[tokens[-1]][0]


def test_population_bodies_must_be_one_array_of_whole_numbers(spark):
    # Bodies made up for the test.
    bodies = ['[["h"],["a","1","01"]]', '[["h"],["a","1","01"]] more', '[["h"],["a","1\\n","01"]]', '[["h"]],[["x"]]', "{}"]
    frame = spark.createDataFrame([(i, 2024, b) for i, b in enumerate(bodies)], "payload_id long, vintage int, body string")
    checked = validate_payloads(frame.withColumn("fetched_at", F.current_timestamp()))
    assert {r["payload_id"] for r in checked.where("valid").collect()} == {0}
