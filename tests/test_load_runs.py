import datetime as dt

from landfall.plans.load_runs import nightly_loads, run_loads, run_report, Load
from landfall.session import new_database

RUN_TS = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_loads_that_fail_before_or_after_writing_end_as_a_clean_run(spark, sf0001, scratch):
    def rows(label, wrap):
        db = new_database(spark, "load_runs_test")
        loads = nightly_loads(spark, sf0001, db, f"{scratch}/{label}", RUN_TS)
        failed = run_loads(spark, {n: Load(wrap(load.start), load.rows) for n, load in loads.items()},
                           f"{db}.log", RUN_TS)
        for _ in range(2):
            assert run_loads(spark, loads, f"{db}.log", RUN_TS) == {}
        report = run_report(spark, loads, f"{db}.log", RUN_TS).collect()
        assert {r["attempts"] for r in report} == {2 if failed else 1}
        assert len(failed) in (0, len(loads))
        return {r["load"]: r["rows_written"] for r in report}

    clean = rows("clean", lambda start: start)
    assert all(clean.values())
    assert rows("after", lambda start: lambda: (start(), 1 / 0)) == clean
