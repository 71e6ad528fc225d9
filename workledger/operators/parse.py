"""Parsing of raw work-log lines.

A log line is ``time,ip,email,unit,size,os,cpu,version[,extra...]``; the
extras depend on the feed. Lines are read as whole text, never as CSV,
because old clients could put commas inside the e-mail address.

``parse_lines`` is the single wide projection every other view here is cut
from. It is one ``select`` of built-in expressions: Catalyst fuses it with the
scan and with the consumer's partial aggregate into one code-generated stage,
and no line ever leaves the JVM.

Feed layouts
------------
=========  ========================  ====================  ======================
feed       field counts              recovery tail         status rule
=========  ========================  ====================  ======================
rc564      8                         4 numeric fields      none
rc572      9 (core) or 12 (+cmc)     5 (last is core)      cmc_ok, if present, 0/1
ogr        9 (status)                5 (last is status)    0 to 2
ogrp2      9 (status)                5 (last is status)    -1 or more
ogrng      9 (status)                never recovered       -1 or more
=========  ========================  ====================  ======================

With ``proxy=True`` the ruler feeds carry no status (8 fields, 4-field tail,
no status check). A line whose field count fits no layout is *ragged*: the
tail is read from the right, the field before it is the unit and the fields
between the IP and the unit are the e-mail, joined with ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.schemas import WORK

# Two accepted time stamp forms: month/day/year and year-month-day, each
# followed by hours:minutes:seconds.
MDY = r"^(-?[0-9]+)/(-?[0-9]+)/(-?[0-9]+) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
YMD = r"^(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

# Whole numbers, joined with commas. Each may end in a line break, as ``$`` allows.
NUMBERS = r"^(?:[0-9]+(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?,)*[0-9]+$"

# Rejection reasons, in the order they are tested.
REASONS = (
    "date format",
    "date range",
    "no comma after date",
    "no comma after ip",
    "short numeric tail",
    "no unit",
    "bad status",
    "bad number",
)

RULER_DIALECTS = ("ogr", "ogrp2", "ogrng")


def _when_map(key: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        value = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(key == k, value) if expr is None else expr.when(key == k, value)
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def _dialect(feed: Column, dialects: dict | None) -> Column:
    """Dialect used to read a feed; by default the feed name itself."""
    if not dialects:
        return feed
    return F.coalesce(_when_map(feed, dialects), feed)


def parse_lines(lines: DataFrame, proxy: bool = False,
                dialects: dict | None = None) -> DataFrame:
    """Every field of every line, typed, plus the verdicts of each check.

    Input columns: ``file_name``, ``line``. One output row per input row.
    ``dialects`` optionally maps a feed name to another dialect (for example
    ``{"ogr": "ogrp2"}``); ``proxy`` reads ruler feeds without a status.
    """
    def field(i: int) -> Column:  # 1-based
        return F.try_element_at(F.col("_f"), F.lit(i))

    def tail(k: int) -> Column:  # k-th field of the recovery tail, 0-based
        return F.when(F.col("_recovered"),
                      F.try_element_at(F.col("_f"), F.col("_tail_n") * -1 + k))

    df = fence(lines.select(
        "file_name", "line",
        C.feed_of(F.col("file_name")).alias("feed"),
        F.split(F.col("line"), ",", -1).alias("_f"),
    ))
    # A time stamp of either form becomes its six numbers, year first. It has no
    # comma of its own, so any other text stays in one piece.
    rest = r"[\s\S]*"
    numbers = F.regexp_replace(F.regexp_replace(field(1), MDY + rest, "$3,$1,$2,$4,$5,$6"),
                               YMD + rest, "$1,$2,$3,$4,$5,$6")
    df = fence(df.select(
        "*",
        _dialect(F.col("feed"), dialects).alias("_dialect"),
        F.size("_f").alias("n_fields"),
        F.split(numbers, ",").alias("_when"),
    ))
    nf = F.col("n_fields")
    d = F.col("_dialect")
    ruler = d.isin(*RULER_DIALECTS)

    # Layout widths and recovery tail length per dialect.
    if proxy:
        right_width = (F.when(d == "rc564", nf == 8)
                       .when(d == "rc572", nf.isin(9, 12))
                       .when(ruler, nf == 8)
                       .otherwise(F.lit(False)))
        tail_n = _when_map(d, {"rc564": 4, "rc572": 5, "ogr": 4, "ogrp2": 4})
    else:
        right_width = (F.when(d == "rc564", nf == 8)
                       .when(d == "rc572", nf.isin(9, 12))
                       .when(ruler, nf == 9)
                       .otherwise(F.lit(False)))
        tail_n = _when_map(d, {"rc564": 4, "rc572": 5, "ogr": 5, "ogrp2": 5})

    date_form = F.coalesce(F.size("_when") == 6, F.lit(False))

    def part(i: int) -> Column:
        return F.when(date_form, F.try_element_at(F.col("_when"), F.lit(i)).try_cast("int"))

    df = fence(df.select(
        "*",
        right_width.alias("_right_width"),
        tail_n.alias("_tail_n"),
        date_form.alias("_date_form"),
        *[part(i).alias(name) for i, name in enumerate(("_y", "_m", "_d", "_hh", "_mi", "_ss"), 1)],
    ).drop("_when"))
    y = F.col("_y")
    year = F.when(y < 97, y + 2000).when(y < 1900, y + 1900).otherwise(y)
    ts_value = F.try_make_timestamp_ntz(year, F.col("_m"), F.col("_d"),
                                        F.col("_hh"), F.col("_mi"), F.col("_ss"))
    tail_cols = F.when(
        F.col("_tail_n").isNotNull() & (F.col("n_fields") >= F.col("_tail_n") + 4),
        F.slice(F.col("_f"), F.col("_tail_n") * -1, F.col("_tail_n")))
    recovered = F.coalesce(F.array_join(tail_cols, ",").rlike(NUMBERS), F.lit(False))
    df = fence(df.select(
        "*",
        F.when(F.col("_date_form"), ts_value).alias("return_time"),
        (~F.col("_right_width") & recovered).alias("_recovered"),
    ).drop("_hh", "_mi", "_ss"))

    rw = F.col("_right_width")
    rec = F.col("_recovered")
    is_rc572 = d == "rc572"
    twelve = is_rc572 & (F.col("n_fields") == 12)

    def pick(right: Column, ragged: Column | None = None) -> Column:
        out = F.when(rw, right)
        if ragged is not None:
            out = out.when(rec, ragged)
        return out

    unit = pick(field(4), F.try_element_at(F.col("_f"), F.col("_tail_n") * -1 - 1))
    email = pick(field(3), F.array_join(
        F.slice(F.col("_f"), 3, F.greatest(F.col("n_fields") - F.col("_tail_n") - 3, F.lit(0))), "."))
    size_t = pick(field(5), tail(0))
    os_t = pick(field(6), tail(1))
    cpu_t = pick(field(7), tail(2))
    ver_t = pick(field(8), tail(3))
    # Ninth field: status for ruler dialects, core for rc572.
    ninth = F.when(rw & ~(ruler & F.lit(proxy)), field(9))
    last_tail = F.when(rec & (F.col("_tail_n") == 5), tail(4))
    status_t = F.when(ruler, F.coalesce(ninth, last_tail))
    core_t = F.when(is_rc572, F.coalesce(ninth, last_tail))
    cmc_last = F.when(rw & twelve, field(10))
    cmc_count_t = F.when(rw & twelve, field(11))
    cmc_ok_t = F.when(rw & twelve, field(12))

    df = fence(df.select(
        "*",
        pick(field(2), field(2)).alias("ip_address"),
        email.alias("email"),
        unit.alias("unit"),
        size_t.alias("_size_t"), os_t.alias("_os_t"), cpu_t.alias("_cpu_t"),
        ver_t.alias("_ver_t"), status_t.alias("_status_t"), core_t.alias("_core_t"),
        cmc_last.alias("cmc_last"), cmc_count_t.alias("_cmc_count_t"),
        cmc_ok_t.alias("_cmc_ok_t"),
    ).drop("_f"))

    # Each number is read once: a field that is there and has no value is no number.
    needed = {"size": C.to_long(F.col("_size_t")), "os": C.to_int(F.col("_os_t")),
              "cpu": C.to_int(F.col("_cpu_t")), "version": C.to_int(F.col("_ver_t"))}
    extra = {"status": "_status_t", "core": "_core_t", "cmc_count": "_cmc_count_t", "cmc_ok": "_cmc_ok_t"}
    df = fence(df.select("*", *[value.alias(name) for name, value in needed.items()],
                         *[C.to_int(F.col(text)).alias(name) for name, text in extra.items()])
               .drop("_size_t", "_os_t", "_cpu_t", "_ver_t"))
    numbers_ok = F.lit(True)
    for name in needed:
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    for name, text in extra.items():
        numbers_ok = numbers_ok & (F.col(text).isNull() | F.col(name).isNotNull())

    status = F.col("status")
    if proxy:
        status = F.when(ruler, F.lit(-32767)).otherwise(status)
    cmc_ok = F.col("cmc_ok")
    status_rule = (
        F.when(ruler & F.lit(proxy), F.lit(True))
        .when(d == "ogr", status.between(0, 2))
        .when(d.isin("ogrp2", "ogrng"), status >= -1)
        .when(is_rc572, cmc_ok.isNull() | cmc_ok.isin(0, 1))
        .otherwise(F.lit(True)))
    # A status that is not an integer is reported as a bad number.
    status_ok = F.coalesce(status_rule, F.lit(True))

    prefix = F.substring(F.col("unit"), 1, 2).try_cast("int")
    project_id = (F.when(d == "rc564", F.lit(205))
                  .when(is_rc572, F.lit(8))
                  .when(d.isin("ogr", "ogrp2"), F.when(prefix == 26, F.lit(25)).otherwise(prefix))
                  .when(d == "ogrng", prefix))

    date_form = F.col("_date_form")
    date_range = (date_form & (F.col("_y") >= 0) & (F.col("_m") >= 1) & (F.col("_d") >= 1)
                  & F.col("return_time").isNotNull())
    layout = rw | (rec & d.isin("rc564", "rc572", "ogr", "ogrp2"))
    unit_ok = F.coalesce(F.col("unit") != "", F.lit(False))

    df = fence(df.withColumn("status", status).select(
        "*",
        project_id.alias("project_id"),
        F.coalesce(date_range, F.lit(False)).alias("date_ok"),
        F.coalesce(layout, F.lit(False)).alias("layout_ok"),
        unit_ok.alias("unit_ok"),
        F.coalesce(status_ok, F.lit(False)).alias("status_ok"),
        F.coalesce(numbers_ok, F.lit(False)).alias("numbers_ok"),
    ))
    reason = (F.when(~F.col("_date_form"), F.lit(REASONS[0]))
              .when(~F.col("date_ok"), F.lit(REASONS[1]))
              .when(F.col("n_fields") < 2, F.lit(REASONS[2]))
              .when(F.col("n_fields") < 3, F.lit(REASONS[3]))
              .when(~F.col("layout_ok"), F.lit(REASONS[4]))
              .when(~F.col("unit_ok"), F.lit(REASONS[5]))
              .when(~F.col("status_ok"), F.lit(REASONS[6]))
              .when(~F.col("numbers_ok"), F.lit(REASONS[7])))
    out = df.select(
        "file_name", "line", "feed", F.col("_dialect").alias("dialect"), "n_fields",
        F.col("_right_width").alias("right_width"), F.col("_recovered").alias("recovered"),
        "return_time", "ip_address", "email", "unit", "size", "os", "cpu", "version",
        "status", "core", "cmc_last", "cmc_count", "cmc_ok", "project_id",
        "date_ok", "layout_ok", "unit_ok", "status_ok", "numbers_ok",
        reason.alias("reason"),
    )
    return fence(out)


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters stay above it.

    Catalyst pushes a filter below a projection by substituting each
    referenced column with its defining expression. For the parse, whose
    verdict columns are built from layers of derived fields, that copies the
    whole parse into the filter many times over: the plan grows by orders of
    magnitude and every line is split and matched again per copy. A filter
    is never pushed below a generator's output, so ``inline`` of a
    one-element array keeps each field computed once per line.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_logs(lines: DataFrame, proxy: bool = False, dialects: dict | None = None) -> DataFrame:
    """Typed fields of every line by its feed's layout.

    ``ok`` is true for a line of a right width whose date is real, whose
    numeric fields are integers and whose status is valid. Ragged lines are
    not split here (see ``recover_ragged``): their layout fields are NULL.
    """
    p = parse_lines(lines, proxy, dialects)
    rw = F.col("right_width")

    def keep(name: str) -> Column:
        return F.when(rw, F.col(name)).alias(name)

    ok = rw & F.col("date_ok") & F.col("unit_ok") & F.col("status_ok") & F.col("numbers_ok")
    return p.select(
        "file_name", "line", ok.alias("ok"), "return_time",
        F.when(F.col("n_fields") >= 3, F.col("ip_address")).alias("ip_address"),
        keep("email"), keep("unit"), keep("size"), keep("os"), keep("cpu"),
        keep("version"), keep("status"), keep("core"), keep("cmc_last"),
        keep("cmc_count"), keep("cmc_ok"), keep("project_id"),
    )


def recover_ragged(lines: DataFrame, proxy: bool = False, dialects: dict | None = None) -> DataFrame:
    """Lines whose field count fits no layout of their feed, read from the
    right with the extra commas taken as part of the e-mail address."""
    p = parse_lines(lines, proxy, dialects).filter(~F.col("right_width"))
    rec = F.col("recovered") & F.col("dialect").isin("rc564", "rc572", "ogr", "ogrp2")

    def keep(name: str) -> Column:
        return F.when(rec, F.col(name)).alias(name)

    return p.select(
        "file_name", "line", rec.alias("recovered"),
        keep("email"), keep("unit"), keep("size"), keep("os"), keep("cpu"),
        keep("version"), keep("status"), keep("core"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` that pass every check."""
    return parsed.filter(F.col("reason").isNull())


def normalize_logs(lines: DataFrame, proxy: bool = False, dialects: dict | None = None,
                   parsed: DataFrame | None = None) -> DataFrame:
    """The seven-column import form of each accepted line.

    The date keeps only the day; OS 43 becomes 27; a version in
    ``[90010477, 99000000)`` carries a build fraction and becomes
    ``version div 10000``. Time of day, IP and unit are dropped.
    """
    p = parsed if parsed is not None else parse_lines(lines, proxy, dialects)
    v = F.col("version")
    return accepted_lines(p).select(
        "file_name",
        F.to_date("return_time").alias("time_stamp"),
        "email",
        "project_id",
        F.col("size").cast(WORK).alias("work_units"),
        F.when(F.col("os") == 43, F.lit(27)).otherwise(F.col("os")).alias("os"),
        "cpu",
        F.when((v >= 90010477) & (v < 99000000), F.expr("version div 10000").cast("int"))
         .otherwise(v).alias("ver"),
    )


def quarantine_logs(lines: DataFrame, proxy: bool = False, dialects: dict | None = None,
                    parsed: DataFrame | None = None) -> DataFrame:
    """Every rejected line with the first reason it fails."""
    p = parsed if parsed is not None else parse_lines(lines, proxy, dialects)
    return p.filter(F.col("reason").isNotNull()).select("file_name", "reason", "line")


def detail_logs(lines: DataFrame, proxy: bool = False, dialects: dict | None = None,
                parsed: DataFrame | None = None, with_feed: bool = False) -> DataFrame:
    """The 17-column full-detail form of every line that parses, without the
    status filter and without folding version or OS codes."""
    p = parsed if parsed is not None else parse_lines(lines, proxy, dialects)
    d = F.col("dialect")
    ruler = d.isin(*RULER_DIALECTS)
    rc5 = d.isin("rc564", "rc572")
    rc572 = d == "rc572"
    rows = p.filter(F.col("date_ok") & F.col("layout_ok") & F.col("unit_ok")
                    & F.col("numbers_ok"))
    cols = [
        "return_time", "ip_address", "email",
        F.when(ruler, F.substring(F.col("unit"), 4, 1 << 30)).otherwise(F.col("unit"))
         .alias("workunit_tid"),
        F.col("os").alias("os_type"), F.col("cpu").alias("cpu_type"), "version",
        F.when(rc572, F.col("core")).alias("core"),
        "project_id",
        F.when(d == "ogr", F.when(F.col("project_id") == 24, F.lit(9))
               .when(F.col("project_id").isin(25, 26), F.lit(10))).alias("real_project_id"),
        F.when(rc5, F.col("size")).alias("rc5_iter"),
        F.when(ruler, F.col("size")).alias("ogr_nodecount"),
        F.when(ruler, F.col("status")).alias("ogr_status"),
        F.when(rc572, F.col("cmc_last")).alias("rc5_cmc_last"),
        F.when(rc572, F.col("cmc_count")).alias("rc5_cmc_count"),
        F.when(rc572, F.col("cmc_ok")).alias("rc5_cmc_ok"),
        F.lit(None).cast("string").alias("bad_ip_address"),
    ]
    if with_feed:
        cols = ["feed", "file_name", F.col("size")] + cols
    return rows.select(*cols)


def filter_results(lines: DataFrame, with_address: bool = False) -> DataFrame:
    """Split ruler-feed lines into verification rows and rejects.

    Only 9-field lines of the ruler feeds can be accepted. A line is
    rejected for ``version <= 8012`` on OS 1 (old clients with a known
    fault), for a unit outside projects 24 and 25, or for a numeric field
    that is not an integer. Status is not checked and nothing is folded.
    ``with_address`` adds the sender's IP ``address`` as written.
    """
    f = F.split(F.col("line"), ",", -1)
    feed = C.feed_of(F.col("file_name"))
    df = fence(lines.select("file_name", "line", feed.alias("_feed")).filter(F.col("_feed").isin(*C.RULER_FEEDS))
               .select("file_name", f.alias("_f")))

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i))

    nine = F.size(F.col("_f")) == 9
    df = fence(df.select(
        "file_name", nine.alias("_nine"),
        field(2).alias("address"), F.when(nine, F.ltrim(field(3))).alias("email"),
        F.when(nine, field(4)).alias("stub_marks"),
        F.when(nine, C.to_long(field(5))).alias("nodecount"),
        F.when(nine, C.to_int(field(6))).alias("os_type"),
        F.when(nine, C.to_int(field(7))).alias("cpu_type"),
        F.when(nine, C.to_int(field(8))).alias("version"),
    ))
    numbers = (F.col("nodecount").isNotNull() & F.col("os_type").isNotNull()
               & F.col("cpu_type").isNotNull() & F.col("version").isNotNull())
    old_client = (F.col("version") <= 8012) & (F.col("os_type") == 1)
    known_unit = F.col("stub_marks").startswith("24") | F.col("stub_marks").startswith("25")
    accepted = F.coalesce(F.col("_nine") & numbers & ~old_client & known_unit, F.lit(False))
    return df.select("file_name", accepted.alias("accepted"), "email", "stub_marks",
                     "nodecount", "os_type", "cpu_type", "version", *(["address"] if with_address else []))
