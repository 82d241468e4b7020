"""Readers and writers: JSON lines, HTTP fetches with a fake transport, JDBC round trips
and versioned table publication."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import BRANCH_FEED
from ledgerline.sources.feeds import read_json_lines, without_corrupt
from ledgerline.sources.http import answered, fetch_into_log, fetch_pages, response_status
from ledgerline.sources.jdbc import read_jdbc, replace_jdbc, write_jdbc
from ledgerline.sources.load_files import plain_number
from ledgerline.sources.tables import publish_tables, read_manifest, read_published


def test_json_lines_keep_malformed_lines_apart(spark, scratch):
    path = os.path.join(scratch, f"branches-{uuid.uuid4().hex}.json")
    # Made-up branch records for the test; the second line is cut off on purpose.
    with open(path, "w") as handle:
        handle.write('{"BRANCH_CODE": 1, "BRANCH_ZIP": "02108", "BRANCH_STATE": "MA"}\n')
        handle.write('{"BRANCH_CODE": 2, "BRANCH_ZIP": \n')
        handle.write('{"BRANCH_CODE": 3, "BRANCH_STATE": "ny", "UNKNOWN": true}\n')
    rows = read_json_lines(spark, path, BRANCH_FEED).cache()
    assert rows.count() == 3
    assert rows.where(F.col("_corrupt_record").isNotNull()).count() == 1
    good = {r["BRANCH_CODE"]: r for r in without_corrupt(rows).collect()}
    assert good["1"]["BRANCH_ZIP"] == "02108" and good["3"]["BRANCH_STATE"] == "ny"
    assert "UNKNOWN" not in without_corrupt(rows).columns


def test_fetch_pages_records_status_body_and_error(spark):
    def fake_transport(url):
        # Made-up responses for the test: one page, one server error, one failed connection.
        if url.endswith("page=1"):
            return 200, '[{"Application_ID": "LA000000001"}]', None
        if url.endswith("page=2"):
            return 404, "Not Found", None
        return None, None, "ConnectionError: refused"

    urls = spark.createDataFrame([(f"https://example.test/api?page={i}",) for i in (1, 2, 3, 1)], "url string")
    fetched = fetch_pages(urls, fake_transport, partitions=2).cache()
    rows = {r["url"][-1]: r for r in fetched.collect()}
    assert len(rows) == 3 and fetched.count() == 3
    assert (rows["1"]["status_code"], rows["2"]["status_code"], rows["3"]["status_code"]) == (200, 404, None)
    assert rows["3"]["error"].startswith("ConnectionError") and rows["1"]["fetched_at"] is not None
    ok = {r["url"][-1]: r["ok"] for r in response_status(fetched).collect()}
    assert ok == {"1": True, "2": False, "3": False}


def test_a_stopped_fetch_requests_only_what_has_no_answer(spark, tmp_path):
    asked, log, repaired = str(tmp_path / "asked"), str(tmp_path / "log"), str(tmp_path / "repaired")

    def transport(url):
        # Made-up responses for the test: until the repair, page 7 stops the task and every tenth page fails.
        with open(asked, "a") as file:
            file.write(url + "\n")
        page = int(url.rsplit("=", 1)[1])
        if not os.path.exists(repaired):
            if page == 7:
                raise RuntimeError("stopped")
            if page % 10 == 0:
                return [(503, "busy", None), (429, "slow down", None), (None, None, "ConnectionError: refused")][page // 10 % 3]
        return (404, "Not Found", None) if page == 5 else (200, f"[{page}]", None)

    pages = [f"https://example.test/api?page={i}" for i in range(60)]
    urls = spark.createDataFrame([(u,) for u in [*pages, pages[0], None]], "url string")
    with pytest.raises(Exception, match="stopped"):
        fetch_into_log(urls, log, transport, partitions=2, portion=6)
    done = {r.url for r in answered(spark.read.parquet(log)).collect()}
    assert 0 < len(done) < 60
    open(asked, "w").close()
    open(repaired, "w").close()
    rows = {r.url: r for r in fetch_into_log(urls, log, transport, partitions=2, portion=6).collect()}
    with open(asked) as file:
        assert sorted(file.read().split()) == sorted(set(pages) - done)
    assert {u: r.status_code for u, r in rows.items()} == {u: 404 if u == pages[5] else 200 for u in pages}
    assert rows[pages[10]].body == "[10]"
    assert len(fetch_into_log(urls, log, transport).collect()) == 60
    with open(asked) as file:
        assert len(file.readlines()) == 60 - len(done)


def test_jdbc_round_trip_with_nulls_and_parallel_read(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame([(i, None if i % 3 == 0 else f"name {i}") for i in range(1, 101)], "ID int, NAME string")
    write_jdbc(df, url, "PEOPLE", num_partitions=2)
    back = read_jdbc(spark, url, table="PEOPLE", partition_column="ID", num_partitions=4)
    assert back.columns == ["ID", "NAME"]
    assert back.rdd.getNumPartitions() == 4
    assert sorted(back.collect()) == sorted(df.collect())
    counted = read_jdbc(spark, url, query="SELECT COUNT(*) AS N FROM PEOPLE WHERE ID > 50")
    assert counted.first()["N"] == 50


def test_a_stopped_export_leaves_the_old_table_whole(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]};create=true"
    replace_jdbc(spark.range(10), url, "NUMBERS")
    broken = spark.range(2000).select(F.when(F.col("id") < 1900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_jdbc(broken, url, "NUMBERS")
    assert read_jdbc(spark, url, table="NUMBERS").count() == 10
    replace_jdbc(spark.range(7), url, "NUMBERS")
    assert read_jdbc(spark, url, table="NUMBERS").count() == 7


def test_a_skewed_key_is_read_in_even_parts(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex[:8]};create=true"
    # Most keys lie close together, a few very far away, and one in ten is missing.
    skewed = F.when(F.col("id") % 10 == 0, None).when(F.col("id") < 50, F.col("id") * 10**15).otherwise(F.col("id"))
    write_jdbc(spark.range(4000).select("id", skewed.alias("K")), url, "SKEWED")
    back = read_jdbc(spark, url, table="SKEWED", partition_column="K", num_partitions=4)
    sizes = [r["count"] for r in back.where("K is not null").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.5 * 900 and back.count() == 4000


@pytest.mark.parametrize(
    "value, text",
    [(40.0, "40"), (12.5, "12.5"), (1e10, "10000000000"), (123456789012.5, "123456789012.5"), (1.25e-7, "0.000000125"), (-2e22, "-2" + "0" * 22), (0.0, "0"), (100.0, "100"), (None, None)],
)
def test_numbers_are_plain_decimals(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(plain_number(F.col("v"))).first()[0] == text


def test_publish_is_versioned_and_failed_runs_stay_invisible(spark, scratch):
    root = os.path.join(scratch, f"warehouse-{uuid.uuid4().hex[:8]}")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    manifest = publish_tables(spark, {"numbers": first}, root)
    assert [tuple(r) for r in manifest.collect()] == [("numbers", 2)]
    # A run that wrote its table but never committed its manifest, as after a crash.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(root, "numbers", "run=99999999T999999999999Z-dead"))
    assert sorted(r["x"] for r in read_published(spark, root, "numbers").collect()) == [1, 2]
    publish_tables(spark, {"numbers": spark.createDataFrame([(3,)], "x int")}, root)
    assert [r["x"] for r in read_published(spark, root, "numbers").collect()] == [3]
    assert read_manifest(spark, root).count() == 2
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "missing")
