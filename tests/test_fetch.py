import datetime as dt
import pathlib
import threading

from loadwright.operators.publish import Workspace
from loadwright.plans.fetch import LANDED_SCHEMA, fetch_payloads, land_run
from loadwright.sources import http


def test_each_run_fetches_every_url_once(spark, scratch_dir):
    # made-up name lists served from local files
    files = [pathlib.Path(scratch_dir, f"list{i}.csv") for i in range(3)]
    for i, file in enumerate(files):
        file.write_text(f"name,gender\nN{i},F\n")
    urls = [f.as_uri() for f in files] + [pathlib.Path(scratch_dir, "absent.csv").as_uri()]
    configured = spark.createDataFrame([(u,) for u in urls + urls[:1]], "url string")
    landed = Workspace(spark).create_empty("landed", LANDED_SCHEMA)
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert land_run(spark, configured.where(f"url != '{urls[1]}'"), spark.table(landed), landed, first, retry_wait=0) == 3
    # a rerun fetches only what is missing
    assert land_run(spark, configured, spark.table(landed), landed, first, retry_wait=0) == 1
    files[0].write_text("changed")
    assert land_run(spark, configured, spark.table(landed), landed, first, retry_wait=0) == 0
    assert land_run(spark, configured, spark.table(landed), landed, second, retry_wait=0) == 4
    rows = {(r.run_date, r.url): r for r in spark.table(landed).collect()}
    assert len(rows) == 8
    assert rows[first, urls[0]].body == "name,gender\nN0,F\n"
    assert rows[second, urls[0]].body == "changed"
    assert rows[second, urls[3]].body is None and rows[second, urls[3]].error


def test_the_latest_run_of_the_table_is_completed(spark, sf0001):
    rows = fetch_payloads(spark, sf0001).collect()
    urls = {r.url for r in spark.read.parquet(f"{sf0001}/fetch_urls.parquet").collect()}
    last = max(r.run_date for r in rows)
    assert urls <= {r.url for r in rows if r.run_date == last}
    assert len({(r.run_date, r.url) for r in rows}) == len(rows)
    plain = [r for r in rows if r.url.startswith("data:text/csv;charset=utf-8,name") and r.status == 200]
    assert plain and all(r.body.startswith("name,gender") for r in plain)


def test_a_failed_fetch_is_tried_again(spark, scratch_dir):
    # the made-up file appears while the first failure waits
    late = pathlib.Path(scratch_dir, "late.csv")
    urls = [late.as_uri(), pathlib.Path(scratch_dir, "never.csv").as_uri(), "data:no comma"]
    landed = Workspace(spark).create_empty("landed", LANDED_SCHEMA)
    configured = spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1)
    threading.Timer(6, late.write_text, ["here"]).start()
    day = dt.date(2024, 1, 1)
    assert land_run(spark, configured, spark.table(landed), landed, day, retry_wait=15) == 3
    rows = {r.url: r for r in spark.table(landed).collect()}
    assert len(rows) == 3 and rows[urls[0]].body == "here" and rows[urls[0]].error is None
    assert rows[urls[1]].error and rows[urls[2]].error.startswith("ValueError")


def test_few_requests_to_one_host_at_once(monkeypatch):
    busy, most, lock = {}, {}, threading.Lock()

    def slow(url, timeout):
        host = url.split("/")[2]
        with lock:
            busy[host] = busy.get(host, 0) + 1
            most[host] = max(most.get(host, 0), busy[host])
            most["all"] = max(most.get("all", 0), sum(busy.values()))
        threading.Event().wait(0.02)
        with lock:
            busy[host] -= 1
        return url, 200, "", None, None

    monkeypatch.setattr(http, "fetch_one", slow)
    urls = [f"http://host{i % 4}/{i}" for i in range(60)]
    assert sorted(row[0] for row in http.fetch_all(urls, 1)) == sorted(urls)
    assert max(most[f"host{i}"] for i in range(4)) <= http.REQUESTS_PER_HOST < most["all"]
