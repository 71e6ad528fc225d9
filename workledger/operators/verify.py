"""Result verification for the Golomb-ruler feeds.

A ruler work unit (a *stub*, ``NN/a-b-c-d-e``) is confirmed when two
different people return the same answer (node count), at least one of them
on a client new enough to be trusted. "People" are identities after retire
merges (``identity_lookup.stats_id``), so one person's aliases never count
twice.

The inputs are the accepted rows of ``parse.filter_results``. Returns are
keyed by account, stub, answer and platform; every summary is a grouped
aggregate over those keys, so the hot accounts that send a large share of
all lines are pre-aggregated map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.functions.numbering import dense_number
from workledger.operators import identity
from workledger.operators.ingest import participant_keys
from workledger.session import materialize

RESULT_KEY = ["id", "stub_id", "nodecount", "os_type", "cpu_type", "version"]
PLATFORM = ["os_type", "cpu_type", "version"]
TRUSTED_CLIENT = 8014
"""Oldest client version whose answers can confirm a stub."""


def returns(accepted: DataFrame, participants: DataFrame, catalog: DataFrame,
            need_account: bool = True) -> DataFrame:
    """Accepted verification rows with the account id (case-insensitive
    address match, least id) and the catalogued stub (exact marks).

    Equal returns of one file are counted (``return_count``) before any join,
    so a busy address brings its counts to the join, not its lines."""
    return matched(count_answers(accepted, "file_name"), participants, catalog, need_account)


def count_answers(accepted: DataFrame, *by: str) -> DataFrame:
    """Equal returns of one address, compared without case, and their number."""
    return accepted.groupBy(*by, C.email_key(F.col("email")).alias("email"), "stub_marks",
                            "nodecount", *PLATFORM).agg(F.count(F.lit(1)).alias("return_count"))


def matched(answers: DataFrame, participants: DataFrame, catalog: DataFrame, need_account: bool = True) -> DataFrame:
    """``count_answers`` with account and stub in place of address and marks."""
    keys = participant_keys(participants).withColumnRenamed("email_key", "email")
    stubs = catalog.select("stub_id", "stub_marks", F.col("project_id").alias("stub_project"))
    return answers.join(keys, "email", "inner" if need_account else "left").drop("email").join(stubs, "stub_marks")


def dated(rows: DataFrame, log_files: DataFrame) -> DataFrame:
    """Add the file's log date."""
    return rows.join(log_files.select("file_name", F.col("log_date").alias("date")), "file_name")


def count_results(rows: DataFrame) -> DataFrame:
    """Return counts per account, stub, answer and platform."""
    return rows.groupBy(*RESULT_KEY).agg(F.sum("return_count").alias("return_count"))


def day_results(dated_returns: DataFrame, day) -> DataFrame:
    return count_results(dated_returns.filter(F.col("date") == C.lit_date(day)))


def merge_results(results: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Add one day's counts to the running counts: known keys add (a
    missing count is 0), new keys are inserted."""
    both = results.select(*RESULT_KEY, "return_count").unionByName(
        day_rows.select(*RESULT_KEY, "return_count"))
    return both.groupBy(*RESULT_KEY).agg(
        F.sum(F.coalesce(F.col("return_count"), F.lit(0))).alias("return_count"))


def results_through(dated_returns: DataFrame, start, day) -> DataFrame:
    """Running counts after merging every day from ``start`` to ``day``:
    the same as folding ``merge_results`` day by day."""
    d = dated_returns.filter(F.col("date").between(C.lit_date(start), C.lit_date(day)))
    return count_results(d)


def with_person(results: DataFrame, lookup: DataFrame) -> DataFrame:
    return results.join(lookup.select("id", "stats_id"), "id", "left") \
        .withColumn("stats_id", F.coalesce("stats_id", "id"))


def flag_repeats(day_rows: DataFrame, earlier: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mark returns that are not new independent witnesses: the same stub
    and answer came earlier from the same account (any platform), or from an
    alias of the same person on the same platform."""
    today = with_person(day_rows, lookup)
    prev = with_person(earlier, lookup)
    same_id = prev.select("stub_id", "nodecount", "id").distinct() \
        .withColumn("_by_id", F.lit(True))
    same_person = prev.select("stub_id", "nodecount", "stats_id", *PLATFORM).distinct() \
        .withColumn("_by_person", F.lit(True))
    flagged = (today.join(same_id, ["stub_id", "nodecount", "id"], "left")
               .join(same_person, ["stub_id", "nodecount", "stats_id", *PLATFORM], "left"))
    repeat = F.coalesce(F.col("_by_id"), F.lit(False)) | F.coalesce(F.col("_by_person"), F.lit(False))
    return flagged.select(*RESULT_KEY, "return_count", (~repeat).alias("independent"))


def summarize_results(results: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per stub and answer: distinct people and the newest client."""
    r = with_person(results, lookup)
    s = r.groupBy("stub_id", "nodecount").agg(
        F.countDistinct("stats_id").alias("participants"),
        F.max("version").alias("max_client"))
    return s.join(catalog.select("stub_id", "project_id"), "stub_id", "left").select(
        "stub_id", "nodecount", "project_id", "participants", "max_client")


def update_summary(summary: DataFrame, touched: DataFrame, results: DataFrame,
                   lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the per-answer summary current: recount only the stub and
    answer pairs touched today from the merged results, keep the rest.

    Run once a day, so nothing that grows with the input is broadcast: merge
    joins move it between the executors only."""
    keys = touched.select("stub_id", "nodecount").distinct().hint("merge")
    lookup, catalog = lookup.hint("merge"), catalog.hint("merge")
    fresh = summarize_results(results.join(keys, ["stub_id", "nodecount"], "left_semi"),
                              lookup, catalog)
    kept = summary.join(keys, ["stub_id", "nodecount"], "left_anti")
    return kept.unionByName(fresh)


def correct_for_retires(results: DataFrame, participants: DataFrame, day) -> DataFrame:
    """Answers whose distinct-person count changes because accounts retired
    on ``day`` now count as their target: counts before and after, and
    whether the answer is still confirmed."""
    d = C.lit_date(day)
    after = identity.identity_lookup(participants).select("id", "stats_id")
    retired = participants.filter(F.col("retire_date") == d).select("id")
    before = (after.join(retired.withColumn("_today", F.lit(True)), "id", "left")
              .select("id", F.when(F.col("_today"), F.col("id"))
                      .otherwise(F.col("stats_id")).alias("stats_id")))
    touched = results.join(retired, "id", "left_semi").select("stub_id", "nodecount").distinct()
    r = results.join(touched, ["stub_id", "nodecount"], "left_semi")
    b = with_person(r, before).groupBy("stub_id", "nodecount").agg(
        F.countDistinct("stats_id").alias("participants_before"))
    a = with_person(r, after).groupBy("stub_id", "nodecount").agg(
        F.countDistinct("stats_id").alias("participants_after"),
        F.max("version").alias("_max_client"))
    j = b.join(a, ["stub_id", "nodecount"])
    return j.filter(F.col("participants_before") != F.col("participants_after")).select(
        "stub_id", "nodecount", "participants_before", "participants_after",
        ((F.col("participants_after") >= 2) & (F.col("_max_client") >= TRUSTED_CLIENT))
        .alias("confirmed_after"))


def confirmed_pairs(summary: DataFrame, quorum: int = 2,
                    min_client: int = TRUSTED_CLIENT) -> DataFrame:
    return summary.filter((F.col("participants") >= quorum) & (F.col("max_client") >= min_client))


def confirmed_stubs(summary: DataFrame, catalog: DataFrame, quorum: int = 2,
                    min_client: int = TRUSTED_CLIENT) -> DataFrame:
    """Stubs with an answer given by at least ``quorum`` people, one on a
    trusted client; each stub once."""
    ok = confirmed_pairs(summary, quorum, min_client).select("stub_id").distinct()
    return catalog.join(ok, "stub_id", "left_semi").select("stub_id", "stub_marks", "project_id")


def witness_changes(dated_returns: DataFrame, participants: DataFrame) -> DataFrame:
    """``stub_id, nodecount, date, change``: by how much the number of
    distinct people behind an answer changes on a day.

    An account counts as itself until it is merged, then as its target. So a
    person is there from their own first return until their account is merged
    into another, and for good once an account merged into theirs has returned
    the answer: at most three changes for each person.
    """
    answer = ["stub_id", "nodecount"]
    merged_on = F.when(F.col("retire_to") >= 1, F.coalesce("retire_date", F.lit(identity.ALWAYS)))
    first = (dated_returns.groupBy(*answer, "id").agg(F.min("date").alias("first"))
             .join(participants.select("id", "retire_to", merged_on.alias("merged")), "id", "left"))
    alone = F.col("merged").isNull() | (F.col("first") < F.col("merged"))
    none = F.lit(None).cast("date")
    own = first.filter(alone).select(*answer, F.col("id").alias("person"), F.col("first").alias("came"),
                                     F.col("merged").alias("left"), none.alias("joined"))
    aliases = first.filter("merged IS NOT NULL").select(
        *answer, F.col("retire_to").alias("person"), none.alias("came"), none.alias("left"),
        F.greatest("first", "merged").alias("joined"))
    person = own.unionByName(aliases).groupBy(*answer, "person").agg(
        *[F.min(c).alias(c) for c in ("came", "left", "joined")])
    away = F.col("left").isNotNull() & (F.col("joined").isNull() | (F.col("joined") > F.col("left")))
    changes = F.array(
        F.struct(F.least("came", "joined").alias("date"), F.lit(1).alias("change")),
        F.struct(F.when(away, F.col("left")).alias("date"), F.lit(-1).alias("change")),
        F.struct(F.when(away, F.col("joined")).alias("date"), F.lit(1).alias("change")))
    return (person.select(*answer, F.inline(changes)).filter("date IS NOT NULL")
            .groupBy(*answer, "date").agg(F.sum("change").alias("change")))


def confirmation_history(dated_returns: DataFrame, participants: DataFrame, catalog: DataFrame, day,
                         quorum: int = 2, min_client: int = TRUSTED_CLIENT) -> DataFrame:
    """When each answer was confirmed, under the identities of each day, and
    whether it still is on ``day``. Answers never confirmed are left out.

    The number of people only changes on the dates of ``witness_changes``, so
    it is known on all days without counting any day anew.
    """
    d, answer = C.lit_date(day), ["stub_id", "nodecount"]
    rows = dated_returns.filter(F.col("date") <= d)
    clients = rows.groupBy(*answer).agg(
        F.max("version").alias("max_client"),
        F.min(F.when(F.col("version") >= min_client, F.col("date"))).alias("trusted"))
    changes = witness_changes(rows, participants).filter(F.col("date") <= d)
    in_order = Window.partitionBy(*answer).orderBy("date")  # one row for each day with a change
    counts = changes.select(*answer, "date", F.sum("change").over(in_order).alias("people"),
                            F.lead("date").over(in_order).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), d)
    since = F.greatest("date", "trusted")
    held = (F.col("people") >= quorum) & (since <= until)
    found = counts.join(clients, answer).filter("trusted IS NOT NULL").groupBy(*answer).agg(
        F.min(F.when(held, since)).alias("first_confirmed"), F.max(F.when(held, until)).alias("last_confirmed"),
        F.max_by("people", "date").alias("participants"), F.first("max_client").alias("max_client"))
    return (found.filter("first_confirmed IS NOT NULL").join(catalog.select("stub_id", "project_id"), "stub_id")
            .select(*answer, "project_id", "first_confirmed", "last_confirmed",
                    (F.col("last_confirmed") == d).alias("confirmed"), "participants", "max_client"))


def unconfirmed_stubs(summary: DataFrame, catalog: DataFrame, quorum: int = 2,
                      min_client: int = TRUSTED_CLIENT) -> DataFrame:
    """Catalogued stubs without a confirmed answer, and what each still lacks."""
    found = summary.groupBy("stub_id").agg(
        F.count(F.lit(1)).alias("answers"), F.max("participants").alias("people"), F.max("max_client").alias("max_client"))
    answers, people = (F.coalesce(c, F.lit(0)).cast("long") for c in ("answers", "people"))
    taken = F.col("stub_marks").startswith("24") | F.col("stub_marks").startswith("25")
    reason = (F.when(~taken, "not verified").when(answers == 0, "unanswered").when(people >= quorum, "old client")
              .when(answers >= 2, "disputed").otherwise("one person"))
    done = confirmed_pairs(summary, quorum, min_client).select("stub_id")
    return catalog.join(done, "stub_id", "left_anti").join(found, "stub_id", "left").select(
        "stub_id", "stub_marks", "project_id", reason.alias("reason"), answers.alias("answers"),
        people.alias("people"), "max_client")


def client_faults(results: DataFrame, summary: DataFrame) -> DataFrame:
    """Per platform: its returns, those for stubs with one confirmed answer,
    and how many of these gave another."""
    judged = (confirmed_pairs(summary).groupBy("stub_id").agg(F.count(F.lit(1)).alias("n"), F.first("nodecount").alias("right"))
              .filter("n = 1").select("stub_id", "right"))
    per_answer = results.groupBy("stub_id", "nodecount", *PLATFORM).agg(F.sum("return_count").alias("n"))

    def total(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long").alias(name)

    counts = per_answer.join(judged, "stub_id", "left").groupBy(*PLATFORM).agg(
        total(F.lit(True), "returns"), total(F.col("right").isNotNull(), "judged"),
        total(F.col("right") != F.col("nodecount"), "wrong"))
    return counts.withColumn("wrong_ratio", F.when(F.col("judged") > 0, F.col("wrong") / F.col("judged")))


ADDRESS = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def linked_people(witnesses: DataFrame) -> DataFrame:
    """``stub_id, nodecount, person, head`` of people who share an address
    with another for the same answer; ``head`` is the least person that links
    lead to. Each round also follows the head's own head, so that long chains
    take few rounds."""
    answer = ["stub_id", "nodecount"]
    shared = witnesses.groupBy(*answer, "address").agg(F.countDistinct("person").alias("n")).filter("n > 1").drop("n")
    links = materialize(witnesses.join(shared, [*answer, "address"]).select(*answer, "person", "address").distinct(), "links")
    heads = links.select(*answer, "person", F.col("person").alias("head")).distinct()
    while True:
        near = (links.join(heads, [*answer, "person"]).groupBy(*answer, "address").agg(F.min("head").alias("head"))
                .join(links, [*answer, "address"]).groupBy(*answer, "person").agg(F.min("head").alias("head")))
        further = heads.select(*answer, F.col("person").alias("head"), F.col("head").alias("next"))
        found = materialize(
            near.join(further, [*answer, "head"], "left").select(*answer, "person", F.least("head", "next").alias("head"))
            .join(heads.withColumnRenamed("head", "before"), [*answer, "person"]), "heads")
        heads = found.drop("before")
        if found.filter("head < before").isEmpty():
            return heads


def independent_witnesses(rows: DataFrame, confirmed: DataFrame) -> DataFrame:
    """How many of a confirmed answer's people are left if those who sent it
    from one address count as one. ``rows`` has ``stub_id, nodecount, person,
    address``; ``confirmed`` has ``project_id`` and ``people`` of each answer."""
    answer = ["stub_id", "nodecount"]
    rows = rows.join(confirmed.select(*answer), answer, "left_semi").withColumn(
        "address", F.when(F.col("address").rlike(ADDRESS), F.col("address")))
    rows = materialize(rows.select(*answer, "person", "address").distinct(), "witnesses")
    linked = linked_people(rows.filter("address IS NOT NULL"))
    joined = linked.groupBy(*answer).agg(F.sum(F.when(F.col("head") != F.col("person"), 1).otherwise(0)).alias("fewer"))
    addresses = rows.groupBy(*answer).agg(F.countDistinct("address").alias("addresses"))
    independent = (F.col("people") - F.coalesce("fewer", F.lit(0))).cast("long")
    return confirmed.join(addresses, answer).join(joined, answer, "left").select(
        *answer, "project_id", "people", "addresses", independent.alias("independent"),
        (independent >= 2).alias("still_confirmed"))


def conflicting_results(results: DataFrame, participants: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Every return of a stub that received more than one distinct answer,
    with the submitter's address, ordered by stub."""
    split = (results.groupBy("stub_id").agg(F.countDistinct("nodecount").alias("_answers"))
             .filter(F.col("_answers") > 1).select("stub_id"))
    rows = results.join(split, "stub_id", "left_semi")
    emails = participants.select("id", F.lower("email").alias("email"))
    return (rows.join(catalog.select("stub_id", "stub_marks"), "stub_id")
            .join(emails, "id", "left")
            .select("stub_id", "stub_marks", "id", "email", "nodecount", *PLATFORM,
                    "return_count")
            .orderBy("stub_id"))


def submission_profile(rows: DataFrame) -> DataFrame:
    """Per account: returns sent and distinct stubs covered."""
    return rows.groupBy("id").agg(F.sum("return_count").alias("returned"),
                                  F.countDistinct("stub_id").alias("uniq_stubs"))


def suspect_submitters(profile: DataFrame, participants: DataFrame,
                       min_returned: int = 100, max_ratio: int = 2) -> DataFrame:
    """Accounts returning many results over few stubs: more than
    ``min_returned`` returns and ``returned div uniq_stubs`` above
    ``max_ratio`` (integer division), highest ratio first."""
    p = profile.withColumn("ratio", C.int_div("returned", "uniq_stubs"))
    emails = participants.select("id", F.lower("email").alias("email"))
    return (p.filter((F.col("returned") > min_returned) & (F.col("ratio") > max_ratio))
            .join(emails, "id", "left")
            .select("id", "email", "returned", "uniq_stubs", "ratio")
            .orderBy(F.col("ratio").desc()))


def verification_progress(catalog: DataFrame, summary: DataFrame, confirmed: DataFrame,
                          day_returns: DataFrame, day) -> DataFrame:
    """Per catalogue project on ``day``: catalogue size, stubs answered,
    stubs confirmed, the day's returns of catalogued stubs and the share
    confirmed. Projects without a measure show zeros."""
    cat = catalog.select("stub_id", "project_id")
    answered = summary.select("stub_id").distinct().withColumn("_ans", F.lit(1))
    done = confirmed.select("stub_id").distinct().withColumn("_done", F.lit(1))
    per = (cat.join(answered, "stub_id", "left").join(done, "stub_id", "left")
           .groupBy("project_id").agg(F.count(F.lit(1)).alias("stub_count"),
                                      F.count("_ans").alias("pass1"),
                                      F.count("_done").alias("pass2")))
    today = day_returns.groupBy(F.col("stub_project").alias("project_id")).agg(
        F.sum("return_count").alias("stubs_returned"))
    out = per.join(today, "project_id", "left")
    return out.select(
        C.lit_date(day).alias("rundate"), "project_id",
        F.col("stub_count").cast("bigint").alias("stub_count"),
        F.col("pass1").cast("bigint").alias("pass1"),
        F.col("pass2").cast("bigint").alias("pass2"),
        F.coalesce("stubs_returned", F.lit(0)).cast("bigint").alias("stubs_returned"),
        (F.col("pass2") / F.col("stub_count")).cast("double").alias("done_ratio"))


def marks(stub_marks: Column) -> Column:
    """The dash-separated marks after the ``NN/`` prefix, as integers."""
    body = F.substring_index(stub_marks, "/", -1)
    return F.transform(F.split(body, "-"), lambda x: x.try_cast("int"))


def stub_length(stub_marks: Column, n: int | None = None) -> Column:
    """Sum of a stub's marks, or of its first ``n``; ``n <= 0`` gives 0."""
    m = marks(stub_marks)
    if n is not None:
        if n <= 0:
            return F.when(stub_marks.isNotNull(), F.lit(0))
        m = F.slice(m, 1, n)
    return F.when(stub_marks.isNotNull(),
                  F.aggregate(m, F.lit(0), lambda acc, x: acc + x))


def stub_lengths(catalog: DataFrame, n: int | None = None) -> DataFrame:
    return catalog.select("stub_id", "stub_marks", "project_id",
                          stub_length(F.col("stub_marks"), n).alias("length"))


def geometric_mean(value: Column) -> Column:
    """Aggregate: n-th root of the product of the non-NULL values, computed
    as ``exp(avg(ln x))`` so large counts cannot overflow. NULL if a value
    is negative or there are none; 0 if a value is 0."""
    v = value.cast("double")
    return (F.when(F.count(value) == 0, F.lit(None).cast("double"))
            .when(F.min(v) < 0, F.lit(None).cast("double"))
            .when(F.min(v) == 0, F.lit(0.0))
            .otherwise(F.exp(F.avg(F.when(v > 0, F.ln(v))))))


def extend_catalog(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """The catalogue plus stubs seen in verification rows but missing from
    it, under project 0 with new ids after the largest one."""
    seen = accepted.select("stub_marks").distinct()
    new = seen.join(catalog.select("stub_marks"), "stub_marks", "left_anti")
    top = catalog.select(F.max("stub_id")).scalar()
    numbered = dense_number(new, ["stub_marks"], "stub_id", start=F.coalesce(top, F.lit(0)) + 1)
    return catalog.select("stub_id", "stub_marks", "project_id").unionByName(
        numbered.select("stub_id", "stub_marks", F.lit(0).alias("project_id")))


def prev_day(day) -> dt.date:
    return C.as_date(day) - dt.timedelta(days=1)
