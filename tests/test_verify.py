"""Verification on small hand-built returns."""


from pyspark.sql import functions as F

from workledger.operators import verify


def test_stub_lengths(spark):
    cat = spark.createDataFrame([(1, "25/3-5-9", 25), (2, None, 25)],
                                "stub_id bigint, stub_marks string, project_id int")
    assert [r.length for r in verify.stub_lengths(cat).orderBy("stub_id").collect()] == [17, None]
    assert verify.stub_lengths(cat, 2).orderBy("stub_id").first().length == 8
    assert verify.stub_lengths(cat, 0).orderBy("stub_id").first().length == 0
    assert verify.stub_lengths(cat, 9).orderBy("stub_id").first().length == 17


def test_geometric_mean_guards(spark):
    df = spark.createDataFrame([(1, 4), (1, 9), (2, 0), (2, 4), (3, -1), (3, 4), (4, None),
                                (5, 10 ** 15), (5, 10 ** 15)], "g int, v bigint")
    got = {r.g: r.m for r in df.groupBy("g").agg(verify.geometric_mean(F.col("v")).alias("m")).collect()}
    assert abs(got[1] - 6.0) < 1e-9
    assert got[2] == 0.0
    assert got[3] is None and got[4] is None
    assert abs(got[5] / 1e15 - 1) < 1e-9


def test_suspects_use_integer_division(spark):
    profile = spark.createDataFrame([(1, 101, 33), (2, 101, 34), (3, 100, 1)],
                                    "id bigint, returned bigint, uniq_stubs bigint")
    parts = spark.createDataFrame([(1, "A@x"), (2, "b@x"), (3, "c@x")], "id bigint, email string")
    got = verify.suspect_submitters(profile, parts).collect()
    assert [(r.id, r.ratio, r.email) for r in got] == [(1, 3, "a@x")]


def _results(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, stub_id bigint, nodecount bigint, os_type int, cpu_type int, "
              "version int, return_count bigint")


def test_confirmation_and_retire_correction(spark):
    import datetime as dt
    d = dt.date(2024, 1, 15)
    res = _results(spark, [(1, 7, 100, 1, 1, 8014, 1), (2, 7, 100, 2, 1, 8012, 1)])
    parts = spark.createDataFrame(
        [(1, "a@x", 0, 0, None, d), (2, "b@x", 0, 0, None, d)],
        "id bigint, email string, listmode int, retire_to bigint, retire_date date, created date")
    cat = spark.createDataFrame([(7, "24/1-2", 24)], "stub_id bigint, stub_marks string, project_id int")
    from workledger.operators import identity
    lookup = identity.identity_lookup(parts)
    summary = verify.summarize_results(res, lookup, cat)
    assert verify.confirmed_stubs(summary, cat).count() == 1
    retired = spark.createDataFrame(
        [(1, "a@x", 0, 0, None, d), (2, "b@x", 0, 1, d, d)],
        "id bigint, email string, listmode int, retire_to bigint, retire_date date, created date")
    fix = verify.correct_for_retires(res, retired, d).collect()
    assert [(r.participants_before, r.participants_after, r.confirmed_after) for r in fix] == [
        (2, 1, False)]
    after = verify.summarize_results(res, identity.identity_lookup(retired), cat)
    assert verify.confirmed_stubs(after, cat).count() == 0


def test_flag_repeats(spark):
    earlier = _results(spark, [(1, 7, 100, 1, 1, 8014, 1), (3, 8, 5, 1, 1, 8014, 1)])
    today = _results(spark, [(1, 7, 100, 2, 2, 8014, 1),   # same id, other platform
                             (2, 8, 5, 1, 1, 8014, 1),     # alias of 3, same platform
                             (4, 8, 5, 2, 1, 8014, 1),     # alias of 3, other platform
                             (5, 7, 100, 1, 1, 8014, 1)])  # a new person
    lookup = spark.createDataFrame([(1, 1), (2, 3), (3, 3), (4, 3), (5, 5)],
                                   "id bigint, stats_id bigint")
    got = {r.id: r.independent for r in verify.flag_repeats(today, earlier, lookup).collect()}
    assert got == {1: False, 2: False, 4: True, 5: True}


def test_merge_results_adds_and_inserts(spark):
    a = _results(spark, [(1, 7, 100, 1, 1, 8014, 2)])
    b = _results(spark, [(1, 7, 100, 1, 1, 8014, 3), (2, 7, 100, 1, 1, 8014, 1)])
    got = {r.id: r.return_count for r in verify.merge_results(a, b).collect()}
    assert got == {1: 5, 2: 1}


def test_daily_update_broadcasts_nothing(spark):
    """Tables that grow with the input would pass through one machine every day."""
    results = spark.createDataFrame([(1, 7, 50, 1, 1, 8014, 1), (2, 7, 50, 1, 1, 8014, 1), (3, 8, 60, 1, 1, 8010, 1)],
                                    "id long, stub_id long, nodecount long, os_type int, cpu_type int, version int, return_count long")
    lookup = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, stats_id long")
    catalog = spark.createDataFrame([(7, "25/1-2", 25), (8, "25/1-3", 25)], "stub_id long, stub_marks string, project_id int")
    before = spark.createDataFrame([(8, 60, 25, 1, 8010)], "stub_id long, nodecount long, project_id int, participants long, max_client int")
    after = verify.update_summary(before, results.filter("id < 3"), results, lookup, catalog)
    assert sorted(map(tuple, after.collect())) == [(7, 50, 25, 1, 8014), (8, 60, 25, 1, 8010)]
    plan = after._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
