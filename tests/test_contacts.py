"""Contact reports that have no SQL statement: checked against exact versions."""

import json

from pyspark.sql import functions as F

from landfall.functions.json_pages import explode_records
from landfall.operators.components import connected_components
from landfall.plans import contacts
from landfall.sources.tables import read_table


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_long_chain_and_hub(spark):
    # A path of 300 nodes (long diameter), a hub joined to 500 leaves, and
    # an isolated pair.
    chain = [(i, i + 1) for i in range(1000, 1299)]
    hub = [(5000, 6000 + i) for i in range(500)]
    pair = [(9001, 9002)]
    edges = spark.createDataFrame(chain + hub + pair, "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    nodes = {n for e in chain + hub + pair for n in e}
    want = _union_find(chain + hub + pair, nodes)
    assert got == {n: c for n, (c, _) in want.items()}


def test_identity_clusters_match_union_find(spark, sf001):
    pages = read_table(spark, sf001, "contact_pages")
    got = {r.Id: (r.cluster_id, r.cluster_size)
           for r in contacts.identity_clusters(pages).collect()}
    recs = contacts.records(pages).select(
        "Id", F.lower(F.regexp_replace("Email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("e")) \
        .collect()
    nodes = {r.Id for r in recs if r.Id is not None}
    by_email = {}
    for r in recs:
        if r.Id is not None and r.e:
            by_email.setdefault(r.e, []).append(r.Id)
    pairs = [(ids[0], other) for ids in by_email.values() for other in ids[1:]]
    want = _union_find(pairs, nodes)
    assert got == want


def test_identity_clusters_follow_links_transitively(spark):
    # Made-up pages for the test: A-B share an email in run 1, B-C in run 2
    # (with different case and padding), D has no email, E stands alone.
    def page(records):
        return json.dumps({"totalSize": len(records), "done": True, "records": records})
    run1 = [{"Id": "A", "Email": "x@a.org"}, {"Id": "B", "Email": " X@A.ORG"},
            {"Id": "D", "Email": None}, {"Id": "E", "Email": "e@a.org"}]
    run2 = [{"Id": "B", "Email": "y@b.org"}, {"Id": "C", "Email": "Y@B.org "},
            {"Id": "D", "Email": ""}]
    pages = spark.createDataFrame([(1, 1, 1, page(run1)), (2, 2, 1, page(run2))],
                                  "page_id long, run_id long, page_no long, body string")
    got = {r.Id: (r.cluster_id, r.cluster_size)
           for r in contacts.identity_clusters(pages).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_distinct_emails_approx_within_five_percent(spark, sf001):
    pages = read_table(spark, sf001, "contact_pages")
    approx = {r.domain: r.approx_emails
              for r in contacts.distinct_emails_approx(pages).collect()}
    emails = contacts.records(pages).select(
        F.lower(F.regexp_replace("Email", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("e")).collect()
    exact = {}
    for r in emails:
        if r.e and "@" in r.e:
            exact.setdefault(r.e.rsplit("@", 1)[1], set()).add(r.e)
    assert set(approx) == set(exact)
    for domain, values in exact.items():
        assert abs(approx[domain] - len(values)) <= 0.05 * len(values)


def test_odd_records_and_bad_pages(spark):
    # Made-up pages for the test: a truncated body, records that is not an
    # array, a missing Title, an extra key, a JSON null and escaped Unicode.
    good = {"totalSize": 2, "done": True, "records": [
        {"Id": "A", "Name": "Zoë", "Email": None, "Level__c": "x", "Phone": "1"},
        {"Id": "B", "Name": "\\u00e9", "Email": " B@X.ORG ", "Level__c": "y", "Title": "t"}]}
    rows = [(1, 1, 1, json.dumps(good)), (2, 1, 2, '{"records": "nope", "done": true}'),
            (3, 1, 3, '{"totalSize": 2, "records": [{"Id": "C"'), (4, 1, 4, "[1, 2]")]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, page_no long, body string")
    checked = {r.page_id: (r.valid, r.records, r.done, r.total_size)
               for r in contacts.page_validation(pages).collect()}
    assert checked == {1: (True, 2, True, 2), 2: (False, None, None, None),
                       3: (False, None, None, None), 4: (False, None, None, None)}
    recs = explode_records(pages).orderBy("pos").collect()
    assert [(r.Id, r.Name, r.Email, r.Title) for r in recs] == [
        ("A", "Zoë", None, None), ("B", "\\u00e9", " B@X.ORG ", "t")]


def test_reports_across_fetches_send_the_run_list_and_not_the_records(spark, scratch):
    # Made-up pages for the test: two fetches of contacts, small in storage.
    body = json.dumps({"records": [{"Id": f"c{i}", "Name": "Ann", "Email": "a@x.org"} for i in range(2000)]})
    path = f"{scratch}/pages"
    spark.createDataFrame([(n, 1 + n % 2, n, body) for n in range(20)],
                          "page_id long, run_id long, page_no long, body string").write.parquet(path)
    pages = spark.read.parquet(path)
    for report in (contacts.history_versions, contacts.churn_per_run, contacts.email_changes):
        plan = report(pages)._jdf.queryExecution().optimizedPlan().toString()
        assert "rightHint=(strategy=broadcast)" in plan
