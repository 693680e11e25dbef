"""The paged-API source fetches every page, over many partitions."""

import json
import os

import pytest

from landfall.plans import contacts
from landfall.session import new_database
from landfall.sources.paged_api import count_pages, read_pages


def _serve(folder, bodies):
    os.makedirs(folder, exist_ok=True)
    for page_no, body in bodies.items():
        with open(os.path.join(folder, f"{page_no}.json"), "w", encoding="utf-8") as handle:
            handle.write(body)


def test_every_page_is_fetched_in_its_own_partition(spark, scratch):
    # Made-up API pages for the test, the last one truncated.
    bodies = {
        1: json.dumps({"totalSize": 3, "done": False, "records": [
            {"Id": "A", "Name": "Ann", "Email": "a@x.org", "Level__c": "1", "Title": "t"},
            {"Id": "B", "Name": "Bo", "Email": None, "Level__c": "2"}]}),
        2: json.dumps({"totalSize": 3, "done": True, "records": [
            {"Id": "C", "Name": "Cy", "Email": "c@x.org", "Level__c": "1", "Title": "u"},
            {"Id": "A", "Name": "Ann", "Email": "a@x.org", "Level__c": "1", "Title": "t"}]}),
        3: '{"totalSize": 3, "records": [{"Id": "D"',
    }
    folder = os.path.join(scratch, "pages")
    _serve(folder, bodies)
    pages = read_pages(spark, "landfall.sources.paged_api:fetch_page_file", 3, {"folder": folder})
    assert pages.rdd.getNumPartitions() == 3
    assert sorted((r.page_no, r.body) for r in pages.collect()) == sorted(bodies.items())

    db = new_database(spark, "t_api")
    rows = contacts.api_snapshot(spark, "landfall.sources.paged_api:fetch_page_file", 3,
                                 f"{db}.contacts", {"folder": folder}, f"{db}.quarantine")
    assert sorted([tuple(r) for r in rows.collect()], key=repr) == sorted(
        [("A", "Ann", "a@x.org", "1", "t"), ("B", "Bo", None, "2", None),
         ("C", "Cy", "c@x.org", "1", "u")], key=repr)
    assert spark.table(f"{db}.quarantine").count() == 1


@pytest.mark.parametrize("sizes", [[3, 3, 1], [3, 3], [2], [0]])
def test_pages_are_counted_from_the_first_one(spark, scratch, sizes):
    # Made-up API pages for the test; the last one may be short.
    bodies = {n: json.dumps({"totalSize": sum(sizes), "records": [{"Id": f"{n}-{i}"} for i in range(size)]})
              for n, size in enumerate(sizes, 1)}
    _serve(scratch, bodies)
    pages = read_pages(spark, "landfall.sources.paged_api:fetch_page_file", params={"folder": scratch})
    assert sorted((r.page_no, r.body) for r in pages.collect()) == sorted(bodies.items())


def test_records_missing_from_the_first_page_are_an_error(scratch):
    # A made-up page that announces records but holds none.
    _serve(scratch, {1: '{"totalSize": 5, "records": []}'})
    with pytest.raises(ValueError, match="none of the 5 records"):
        count_pages("landfall.sources.paged_api:fetch_page_file", {"folder": scratch})


def test_many_pages_share_partitions_in_a_folder_given_as_uri(spark, scratch):
    # Made-up bodies for the test.
    bodies = {n: f"body {n}" for n in range(1, 601)}
    _serve(scratch, bodies)
    pages = read_pages(spark, "landfall.sources.paged_api:fetch_page_file", 600, {"folder": f"file://{scratch}"})
    assert pages.rdd.getNumPartitions() == 256
    assert sorted((r.page_no, r.body) for r in pages.collect()) == sorted(bodies.items())
