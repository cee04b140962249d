"""Page-level operators: from stored snapshots to the page layer.

The flow is ``snapshots -> distinct -> recognised URL -> read pages`` and then
column expressions for result counts, page counts and capture stamps. Reading
markup is the only Python step (one Arrow batch at a time); the rest is native.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from itertools import accumulate
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid import schemas
from rentgrid.config import CARDS_PER_PAGE, LOCAL_TZ, MISSING, PORTAL_A, PORTAL_Z, PORTALS
from rentgrid.functions.html_cards import CARD_FIELDS, read_page
from rentgrid.functions.sqltext import digits_number as digits_number_sql
from rentgrid.functions.sqltext import lit
from rentgrid.functions.text import strip

# ---------------------------------------------------------------- URLs


def _case(pairs) -> str:
    """SQL ``CASE`` over portals from (condition, value) text pairs."""
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in pairs) + " END"


def url_base_sql(url: str = "url") -> str:
    """Portal whose URL pattern the URL matches; NULL for unrecognised URLs."""
    return _case((f"{url} RLIKE {lit(p.url_pattern)}", lit(p.base)) for p in PORTALS.values())


def host_base_sql(url: str = "url") -> str:
    """Portal by URL host alone (recognised pattern or not)."""
    host = f"regexp_extract({url}, {lit(r'^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)')}, 1)"
    return _case((f"{host} = {lit(p.origin.split('://', 1)[1])}", lit(p.base)) for p in PORTALS.values())


def url_parts_sql(url: str = "url") -> dict[str, str]:
    """``base``, ``tipo_imovel``, ``cidade`` and ``page`` of a URL as SQL text."""
    def group(n):
        return _case((f"{url} RLIKE {lit(p.url_pattern)}", f"regexp_extract({url}, {lit(p.url_pattern)}, {n})")
                     for p in PORTALS.values())

    def page_of(p):
        rest = f"regexp_extract({url}, {lit(p.url_pattern)}, 3)"
        number = f"try_cast(regexp_extract({rest}, 'pagina-([0-9]+)', 1) AS INT)"
        if p.first_page is not None:
            number = f"coalesce({number}, {p.first_page})"
        return f"{url} RLIKE {lit(p.url_pattern)}", number

    return {
        "base": url_base_sql(url),
        "tipo_imovel": group(1),
        "cidade": group(2),
        "page": _case(page_of(p) for p in PORTALS.values()),
    }


def url_base(url="url") -> Column:
    return F.expr(url_base_sql(url))


def host_base(url="url") -> Column:
    return F.expr(host_base_sql(url))


def with_url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``base``, ``tipo_imovel``, ``cidade`` and ``page`` recovered from the URL.

    Unrecognised URLs get NULL in all four; callers drop them.
    """
    parts = url_parts_sql(url)
    keep = [f"`{c}`" for c in df.columns if c not in parts]
    return df.selectExpr(*keep, *[f"{e} AS {n}" for n, e in parts.items()])


def url_parts(snapshots: DataFrame) -> DataFrame:
    """One row per distinct recognised URL: portal, type, city and page number."""
    urls = snapshots.select("url").distinct()
    return (
        with_url_parts(urls)
        .where(F.col("base").isNotNull())
        .select("url", "base", "tipo_imovel", "cidade", "page")
    )


def page_url(base: Column, tipo: Column, cidade: Column, page: Column) -> Column:
    """Result-page URL of a portal search."""
    out = None
    for p in PORTALS.values():
        value = F.format_string(p.page_url, tipo, cidade, page)
        out = F.when(base == F.lit(p.base), value) if out is None else out.when(base == F.lit(p.base), value)
    return out


# ---------------------------------------------------------------- capture stamps


def local_time_sql(ts: str = "fetched_at") -> str:
    """The instant as wall-clock time of the portals' zone (TIMESTAMP_NTZ)."""
    return f"convert_timezone({lit(LOCAL_TZ)}, {ts})"


def local_time(ts="fetched_at") -> Column:
    if isinstance(ts, str):
        return F.expr(local_time_sql(ts))
    return F.convert_timezone(None, F.lit(LOCAL_TZ), ts)


def capture_stamp_sql(ts: str = "fetched_at") -> dict[str, str]:
    """``data`` (yyyy-MM-dd HH:mm:ss, fractions dropped), ``ano``, ``mes``, ``dia``."""
    local = local_time_sql(ts)
    return {
        "data": f"date_format({local}, 'yyyy-MM-dd HH:mm:ss')",
        "ano": f"CAST(year({local}) AS STRING)",
        "mes": f"CAST(month({local}) AS STRING)",
        "dia": f"CAST(dayofmonth({local}) AS STRING)",
    }


def capture_stamp_columns(ts="fetched_at") -> list[Column]:
    return [F.expr(e).alias(n) for n, e in capture_stamp_sql(ts).items()]


def capture_date(data="data") -> Column:
    """Capture date of a layer row: the date part of its ``data`` stamp."""
    d = F.col(data) if isinstance(data, str) else data
    return F.to_date(d.substr(1, 10))


def capture_stamp(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("fetched_at").distinct().select("fetched_at", *capture_stamp_columns())


def capture_window(first_day: date, last_day: date | None = None):
    """UTC instants bounding the local capture days ``first_day..last_day``.

    Filtering snapshots on ``fetched_at`` with these bounds reaches the Parquet
    scan, so a one-day job reads one day of pages.
    """
    last_day = last_day or first_day
    zone = ZoneInfo(LOCAL_TZ)
    start = datetime.combine(first_day, time.min, zone).astimezone(ZoneInfo("UTC"))
    end = datetime.combine(last_day + timedelta(days=1), time.min, zone).astimezone(ZoneInfo("UTC"))
    return start.replace(tzinfo=None), end.replace(tzinfo=None)


def captured_between(snapshots: DataFrame, first_day: date, last_day: date | None = None) -> DataFrame:
    start, end = capture_window(first_day, last_day)
    # Bounds carry an explicit offset, so they are the same instants in any session zone.
    lo = F.lit(start.isoformat(sep=" ") + "+00:00").cast("timestamp")
    hi = F.lit(end.isoformat(sep=" ") + "+00:00").cast("timestamp")
    return snapshots.where((F.col("fetched_at") >= lo) & (F.col("fetched_at") < hi))


# ---------------------------------------------------------------- counts


def result_count_sql(header_text: str = "header_text") -> str:
    """Every digit of the results header as one number; 0.0 without header or digits."""
    return digits_number_sql(header_text)


def result_count(header_text="header_text") -> Column:
    return F.expr(result_count_sql(header_text))


def page_count_sql(base: str = "base", imoveis: str = "imoveis") -> str:
    """Estimated result pages: A ``bround(n/20 + 2)``; Z ``floor(n/20) + 1`` if n > 0 else 0."""
    n = imoveis
    return (
        f"CASE WHEN {base} = {lit(PORTAL_A.base)} THEN bround({n} / {CARDS_PER_PAGE} + 2, 0) "
        f"WHEN {base} = {lit(PORTAL_Z.base)} THEN CAST(CASE WHEN {n} > 0 THEN floor({n} / {CARDS_PER_PAGE}) + 1 "
        f"ELSE 0 END AS DOUBLE) END"
    )


def page_count(base="base", imoveis="imoveis") -> Column:
    return F.expr(page_count_sql(base, imoveis))


# ---------------------------------------------------------------- reading pages

_CARD_ARROW = pa.struct(
    [
        pa.field(
            name,
            {
                "int": pa.int32(),
                "boolean": pa.bool_(),
                "string": pa.string(),
                "array<string>": pa.list_(pa.string()),
            }[kind],
        )
        for name, kind in CARD_FIELDS
    ]
)


# Pages that a task reads at a time, so that it never holds the cards of a whole batch as Python objects.
PAGES_AT_ONCE = 32


def _card_lists(pages: list[list[dict]]) -> pa.ListArray:
    """The cards of each page as one Arrow column, built field by field."""
    cards = [card for page in pages for card in page]
    fields = [pa.array([card[f.name] for card in cards], f.type) for f in _CARD_ARROW]
    ends = pa.array([0, *accumulate(map(len, pages))], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, fields=list(_CARD_ARROW)))


def _reader(with_cards: bool, keep_html: bool, with_key: bool = False):
    def read_batches(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                yield read_batch(whole.slice(start, PAGES_AT_ONCE))

    def read_batch(batch):
        headers, cards = [], []
        for html, base in zip(batch.column("html"), batch.column("base")):
            portal = PORTALS.get(base.as_py())
            header, found = (None, []) if portal is None else read_page(html.as_py(), portal, with_cards)
            headers.append(header)
            cards.append(found)
        out = {
            "url": batch.column("url"),
            "html": batch.column("html") if keep_html else pa.nulls(batch.num_rows, pa.string()),
            "status": batch.column("status"),
            "fetched_at": batch.column("fetched_at"),
            "base": batch.column("base"),
            "header_text": pa.array(headers, pa.string()),
            "cards": _card_lists(cards),
        }
        if with_key:
            out["html_key"] = batch.column("html_key")
        return pa.RecordBatch.from_pydict(out)

    return read_batches


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Identical repeated snapshot rows count once.

    A plain ``distinct`` hashes whole rows (markup included) and aggregates
    map-side before the shuffle, with no sort.
    """
    return snapshots.select("url", "html", "status", "fetched_at").distinct()


def snapshot_marks(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with a digest (null without a body) in place of their markup."""
    return snapshots.selectExpr("url", "status", "fetched_at", "sha2(html, 256) AS html_key").distinct()


def read_pages(
    snapshots: DataFrame,
    with_cards: bool = True,
    keep_html: bool = False,
    dedup: bool = True,
) -> DataFrame:
    """Read stored pages with a body and a recognised URL.

    Returns one row per page: url, html (only with ``keep_html``), status,
    fetched_at, base, header_text and ``cards`` (array of raw card structs).
    Pages are read once; callers derive the page layer and the card table from
    the same result.
    """
    pages = distinct_snapshots(snapshots) if dedup else snapshots.select(
        "url", "html", "status", "fetched_at"
    )
    pages = pages.where(F.col("html").isNotNull()).withColumn("base", url_base())
    pages = pages.where(F.col("base").isNotNull())
    return pages.select("url", "html", "status", "fetched_at", "base").mapInArrow(
        _reader(with_cards, keep_html), schemas.PARSED_PAGE
    )


def read_distinct_pages(snapshots: DataFrame, with_cards: bool = True, deal: bool = False) -> DataFrame:
    """Read pages, each repeated snapshot once (markup not kept).

    Identical snapshot rows give identical located cards, so repeats are
    dropped after reading, keyed by URL, status, fetch instant and a digest of
    the markup: the shuffle then carries located text instead of whole pages.

    One task scans all pages of a Parquet row group and reads them too. With ``deal``,
    pages are first dealt evenly over the tasks, which moves their markup. Repeats then
    meet in one task and are dropped before reading, so located text isn't moved as well.
    """
    pages = snapshots.where("html IS NOT NULL").selectExpr(
        "url", "html", "status", "fetched_at", f"{url_base_sql()} AS base", "sha2(html, 256) AS html_key"
    ).where("base IS NOT NULL")
    if deal:
        once = "row_number() OVER (PARTITION BY url, fetched_at, status, html_key ORDER BY url) AS _rn"
        pages = pages.repartition("url", "fetched_at").selectExpr("*", once).where("_rn = 1").drop("_rn")
    schema = T.StructType(list(schemas.PARSED_PAGE.fields) + [T.StructField("html_key", T.StringType())])
    parsed = pages.mapInArrow(_reader(with_cards, False, with_key=True), schema)
    parsed = parsed.drop("html") if deal else parsed.drop("html").distinct()
    return parsed.drop("html_key").withColumn("html", F.lit(None).cast("string"))


def page_layer(parsed: DataFrame) -> DataFrame:
    """The page layer from read pages: portal, type, city, counts and capture stamp."""
    parts = url_parts_sql("url")
    df = parsed.selectExpr(
        f"{parts['cidade']} AS cidade",
        f"{parts['tipo_imovel']} AS tipo_imovel",
        f"{result_count_sql()} AS imoveis",
        "base",
        "url",
        "status AS status_code",
        "html",
        *[f"{e} AS {n}" for n, e in capture_stamp_sql().items()],
        "fetched_at",
        "cards",
    )
    return df.selectExpr(
        *[c for c in df.columns if c not in ("fetched_at", "cards")],
        f"{page_count_sql()} AS paginas", "fetched_at", "cards",
    )


def page_table(snapshots: DataFrame) -> DataFrame:
    """Page layer of all stored pages (one row per distinct snapshot with a body)."""
    parsed = read_pages(snapshots, with_cards=False, keep_html=True)
    return page_layer(parsed).select(*schemas.PAGE_COLUMNS)


def result_counts(snapshots: DataFrame) -> DataFrame:
    parsed = read_distinct_pages(snapshots, with_cards=False)
    return parsed.select("url", "fetched_at", "base", result_count().alias("imoveis"))


def page_counts(snapshots: DataFrame) -> DataFrame:
    return result_counts(snapshots).withColumn("paginas", page_count())


# ---------------------------------------------------------------- cards


def cards_of_pages(pages: DataFrame) -> DataFrame:
    """One row per located card of page-layer rows, with the page's columns.

    Portal A pages announcing no results are not searched for cards.
    """
    keep = (F.col("base") != PORTAL_A.base) | (F.col("imoveis") > 0)
    page_cols = [c for c in pages.columns if c not in ("cards", "html")]
    return pages.where(keep).select(*page_cols, F.inline("cards"))


def card_id() -> Column:
    """Portal listing id of a card: A ``data-item-card`` of its first link
    (``Sem info`` without a link); Z ``data-id`` stripped."""
    a = F.when(~F.col("link_found"), F.lit(MISSING)).otherwise(F.col("id_attr"))
    z = strip("id_attr")
    return F.when(F.col("base") == PORTAL_A.base, a).otherwise(z)


def card_table(snapshots: DataFrame) -> DataFrame:
    """All located cards of distinct stored pages, with page columns and raw fields."""
    pages = page_layer(read_distinct_pages(snapshots))
    return cards_of_pages(pages).withColumn("id", card_id())


def card_ids(snapshots: DataFrame) -> DataFrame:
    return card_table(snapshots).select(
        "url", "fetched_at", "base", F.col("card_pos").cast("int").alias("card_pos"), "id"
    )


# ---------------------------------------------------------------- crawl planning


def seed_urls(requests: DataFrame) -> DataFrame:
    """First-page URL of every portal, type and city a saved search asks for."""
    triples = (
        requests.select("request_id", F.explode(F.array_distinct("portals")).alias("base"), "cities", "types")
        .select("request_id", "base", F.explode(F.array_distinct("cities")).alias("cidade"), "types")
        .select("request_id", "base", "cidade", F.explode(F.array_distinct("types")).alias("tipo_imovel"))
    )
    url = page_url(F.col("base"), F.col("tipo_imovel"), F.col("cidade"), F.lit(1))
    return triples.where(url.isNotNull()).select(
        "request_id", "base", "tipo_imovel", "cidade", url.alias("url")
    )


def crawl_frontier(pages: DataFrame) -> DataFrame:
    """Every result page to fetch per capture day, portal, type and city.

    The page count per search is its largest estimate of the day; map-side
    partial aggregation keeps the shuffle to one row per search and task.
    """
    widest = pages.groupBy(
        capture_date().alias("capture_date"), "base", "tipo_imovel", "cidade"
    ).agg(F.max("paginas").cast("long").alias("n"))
    widest = widest.where(F.col("n") >= 1)
    out = widest.select(
        "capture_date", "base", "tipo_imovel", "cidade",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("page"),
    )
    return out.select(
        "capture_date", "base", "tipo_imovel", "cidade",
        F.col("page").cast("int").alias("page"),
        page_url(F.col("base"), F.col("tipo_imovel"), F.col("cidade"), F.col("page")).alias("url"),
    )


def crawl_health(snapshots: DataFrame) -> DataFrame:
    """Daily crawl health per portal: snapshots, failures, bad URLs, empty pages, cards."""
    snaps = snapshot_marks(snapshots)
    pages = page_layer(read_distinct_pages(snapshots))
    page_stats = pages.select(
        F.to_date(local_time("fetched_at")).alias("capture_date"),
        "base",
        F.when((F.col("base") == PORTAL_A.base) & (F.col("imoveis") <= 0), F.lit(0))
        .otherwise(F.size("cards")).alias("n_cards"),
        (F.col("imoveis") == 0).cast("long").alias("empty"),
    ).groupBy("capture_date", "base").agg(
        F.sum("empty").alias("empty_pages"), F.sum("n_cards").cast("long").alias("cards")
    )
    snap_stats = (
        snaps.select(
            F.to_date(local_time("fetched_at")).alias("capture_date"),
            host_base().alias("base"),
            F.col("html_key").isNull().cast("long").alias("no_body"),
            (F.col("status") != 200).cast("long").alias("non_200"),
            (F.col("html_key").isNotNull() & url_base().isNull()).cast("long").alias("bad_url"),
        )
        .where(F.col("base").isNotNull())
        .groupBy("capture_date", "base")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.sum("no_body").alias("no_body"),
            F.sum(F.coalesce("non_200", F.lit(0))).alias("non_200"),
            F.sum("bad_url").alias("bad_url"),
        )
    )
    out = snap_stats.join(page_stats, ["capture_date", "base"], "left")
    return out.select(
        "capture_date", "base", "snapshots", "no_body", "non_200", "bad_url",
        F.coalesce("empty_pages", F.lit(0)).cast("long").alias("empty_pages"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
    )


def extraction_rejects(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots that yield no card, each with the first reason that applies."""
    snaps = snapshot_marks(snapshots)
    pages = page_layer(read_distinct_pages(snapshots))
    found = pages.select(
        "url", "fetched_at", F.col("status_code").alias("status"), "imoveis",
        F.when((F.col("base") == PORTAL_A.base) & (F.col("imoveis") <= 0), F.lit(0))
        .otherwise(F.size("cards")).alias("n_cards"),
    )
    bodyless = snaps.where(F.col("html_key").isNull()).select(
        "url", "fetched_at", "status", F.lit("no_body").alias("reason")
    )
    unrecognised = snaps.where(F.col("html_key").isNotNull() & url_base().isNull()).select(
        "url", "fetched_at", "status", F.lit("bad_url").alias("reason")
    )
    cardless = found.where(F.col("n_cards") == 0).select(
        "url", "fetched_at", "status",
        F.when(F.col("imoveis") == 0, F.lit("no_results")).otherwise(F.lit("no_cards")).alias("reason"),
    )
    return bodyless.unionByName(unrecognised).unionByName(cardless)
