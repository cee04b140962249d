"""Resolve not-modified revisits in web archives to the responses they stand for.

A crawler that is told "not modified" stores a revisit without a body. Its content is
that of the latest earlier full response for the same canonical URL, as long as the
validators agree; its headers bring the stored ones up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Captures of one URL are searched in spans of so many seconds, so a URL that is fetched all the time is split.
SPAN_SECONDS = 3600

# Headers that describe the stored body or one connection; a revisit doesn't change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "digest",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: str) -> str:
    """SQL for a URL without scheme, ``www.``, default port, fragment and last slash, its parameters sorted.

    The host is lower-case; path and parameters keep their case.
    """
    bare = f"regexp_replace(regexp_replace(trim({url}), '#.*$', ''), '^[A-Za-z][A-Za-z0-9+.-]*://', '')"
    host = f"regexp_replace(regexp_replace(lower(regexp_extract({bare}, '^[^/?]*', 0)), '^www[.]', ''), ':(80|443)$', '')"
    path = f"regexp_replace(regexp_extract({bare}, '^[^/?]*([^?]*)', 1), '/+$', '')"
    query = f"array_join(array_sort(split(nullif(regexp_extract({bare}, '[?](.*)$', 1), ''), '&')), '&')"
    return f"concat({host}, {path}, coalesce(concat('?', {query}), ''))"


def _weak(tag: str) -> str:
    return f"regexp_replace(trim({tag}), '^W/', '')"


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each not-modified revisit with the full response that it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` (200 for a full
    response, 304 for a revisit; others take no part) and ``headers``, a map with
    lower-case names. Returns ``record_id, url, captured_at, response_id, outcome,
    headers`` for each revisit:

    - ``outcome`` is ``resolved``, ``changed`` where a validator (``etag`` without its
      weakness mark, else ``last-modified``) differs from the response's, ``unchecked``
      where they have none in common, or ``missing`` without an earlier response.
    - ``response_id`` names the record that holds the body, unless changed or missing.
    - ``headers`` are the response's, with those of the revisit that may replace them.

    Of responses at one instant the one with the largest ``record_id`` counts; one at the
    revisit's own instant isn't earlier. Revisits without URL or time are missing theirs.
    A response stored several times counts once, and one without ``record_id`` not at all;
    every row of a revisit is returned.
    """
    rows = captures.where("status IN (200, 304)").selectExpr(
        "record_id", "url", "captured_at", "status", "headers", f"{canonical_url('url')} AS page",
        f"cast(floor(unix_timestamp(captured_at) / {SPAN_SECONDS}) as long) AS span")
    full = F.expr("if(status = 200 AND page IS NOT NULL AND captured_at IS NOT NULL AND record_id IS NOT NULL, struct(captured_at, record_id), null)")
    # The last response of each span, and from it the last one before each span.
    latest = rows.groupBy("page", "span").agg(F.max(full).alias("latest"))
    before = latest.select("page", "span", F.last("latest", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    instant = F.expr("unix_micros(captured_at)")
    inside = Window.partitionBy("page", "span").orderBy(instant).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("own", F.max(full).over(inside)).where("status = 304")
        .alias("r").join(before.alias("b"), F.expr("r.page = b.page AND r.span = b.span"), "left")
        .selectExpr("r.record_id", "r.url", "r.captured_at", "r.headers AS sent", "coalesce(own, carried).record_id AS found_id")
    )
    # Repeated records that differ are told apart by time, URL and headers, so reruns agree.
    copies = Window.partitionBy("response_id").orderBy(F.desc("captured_at"), "url", F.to_json("held"))
    stored = (
        rows.where("status = 200 AND record_id IS NOT NULL")
        .selectExpr("record_id AS response_id", "headers AS held", "captured_at", "url")
        .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("response_id", "held")
    )
    etags, dates = (f"{_weak(f'sent[{name!r}]')} = {_weak(f'held[{name!r}]')}" for name in ("etag", "last-modified"))
    kept = ", ".join(f"'{name}'" for name in KEPT_HEADERS)
    return (
        found.join(stored, F.expr("found_id = response_id"), "left")
        .selectExpr("*", f"coalesce({etags}, {dates}) AS same")
        .selectExpr("*", "CASE WHEN found_id IS NULL THEN 'missing' WHEN same THEN 'resolved' "
                         "WHEN NOT same THEN 'changed' ELSE 'unchecked' END AS outcome")
        .selectExpr(
            "record_id", "url", "captured_at",
            "if(outcome IN ('resolved', 'unchecked'), found_id, null) AS response_id", "outcome",
            f"""if(outcome IN ('resolved', 'unchecked'), map_concat(
                map_filter(coalesce(held, map()), (k, v) -> k IN ({kept}) OR NOT array_contains(map_keys(coalesce(sent, map())), k)),
                map_filter(coalesce(sent, map()), (k, v) -> k NOT IN ({kept}))), sent) AS headers""")
    )
