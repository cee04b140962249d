"""URL filter by rules, and by the reputation of hosts where no rule fits.

A host's share of bad pages is estimated from pages whose outcome is known. Few pages
say little, so the estimate starts from that of the host's registered domain, which
starts from that of its suffix, which starts from that of all pages: beta-binomial
priors, whose weights are fitted to how much hosts, domains and suffixes really differ.
A host is blocked when even a low estimate of its share of bad pages is too high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.session import stored

BLOCK, ALLOW = "block", "allow"
#: A host is blocked when its share of bad pages, less so many standard deviations, is above the limit.
DEVIATIONS = 1.645
MOST_BAD = 0.5
#: Bounds of a prior's weight, in pages; the upper one also holds where nothing differs.
WEIGHTS = (1.0, 1000.0)

# Suffixes with two labels: a general one before a country's, as in co.uk.
SUFFIX = r"((?:(?:ac|co|com|edu|gov|net|org)\\.[a-z]{2}|[^.]*))$"


def url_place(url: str) -> dict[str, str]:
    """SQL for ``host`` and ``path`` of a URL: what follows the first ``://``; otherwise both are empty.

    The host ends at a slash, a question mark or a hash, and the path at the latter two.
    """
    after = f"substring({url}, nullif(locate('://', {url}), 0) + 3)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": f"coalesce(translate(regexp_extract({after}, '^[^/?#]*', 0), '{upper}', '{lower}'), '')",
            "path": f"coalesce(regexp_extract({after}, '^[^/?#]*([^?#]*)', 1), '')"}


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules`` for each of ``hosts`` with rules for itself or a domain above it, longest first."""
    above = hosts.selectExpr("host", "split(host, '[.]') AS labels").selectExpr(
        "host", "explode(transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))) AS rule_host")
    told = rules.selectExpr("host AS rule_host", "path", "concat(host, path) AS rule", "verdict")
    return above.join(told, "rule_host").groupBy("host").agg(F.expr(
        "reverse(array_sort(collect_list(struct(length(rule) AS size, rule, path, verdict)))) AS rules"))


def _prior_weight(groups: DataFrame, parent: str) -> float:
    """How many pages the parent's share of bad pages is worth, from how its ``groups`` differ.

    ``groups`` has ``bad`` and ``known`` pages, and the same of the parent. What the groups' bad
    pages vary beyond chance tells how alike pages of one group are, and so the weight.
    """
    spread, chance, alike = groups.selectExpr(
        "cast(known AS double) AS n", "bad", f"try_divide({parent}_bad, {parent}_known) AS p").selectExpr(
        "sum(pow(bad - n * p, 2))", "sum(n * p * (1 - p))", "sum(n * (n - 1) * p * (1 - p))").first()
    if not alike or spread <= chance:
        return WEIGHTS[1]
    return min(WEIGHTS[1], max(WEIGHTS[0], alike / (spread - chance) - 1))


def _posterior(rows: DataFrame, level: str, parent: str, weight: float) -> DataFrame:
    """Mean and variance of each row's share of bad pages, the doubt about its parent's share included."""
    pages = f"({level}_known + {weight}D)"
    return rows.withColumn(f"{level}_share", F.expr(f"({level}_bad + {weight}D * {parent}_share) / {pages}")).withColumn(
        f"{level}_variance", F.expr(f"{level}_share * (1 - {level}_share) / ({pages} + 1) + pow({weight}D / {pages}, 2) * {parent}_variance"))


def reputations(outcomes: DataFrame) -> DataFrame:
    """``host, known, bad, share, low_share`` for each host of ``outcomes`` (``host``, ``known``, ``bad``: pages).

    ``share`` is the estimated share of bad pages and ``low_share`` its lower bound. Hosts
    without known pages have those of their domain. Without any known page, shares are one half
    and no bound is above it.
    """
    hosts = outcomes.groupBy("host").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    # Neither a user name nor a port tells hosts apart; an address in numbers is its own domain.
    hosts = hosts.withColumn("name", F.expr(r"regexp_replace(regexp_replace(host, '^.*@', ''), ':[0-9]*$', '')"))
    hosts = hosts.withColumn("suffix", F.expr(f"if(name RLIKE '^[0-9.]+$', '', regexp_extract(name, '{SUFFIX}', 1))"))
    hosts = stored(hosts.withColumn("domain", F.expr(
        r"if(suffix = '', name, concat(regexp_extract(left(name, length(name) - length(suffix)), '([^.]*\\.)$', 1), suffix))")),
        "known-hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("known").alias("domain_known"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_known").alias("suffix_known"), F.sum("domain_bad").alias("suffix_bad"))
    known, bad = suffixes.agg(F.coalesce(F.sum("suffix_known"), F.lit(0)), F.coalesce(F.sum("suffix_bad"), F.lit(0))).first()
    overall = bad / known if known else 0.5

    suffixes = suffixes.selectExpr("*", f"{known}L AS all_known", f"{bad}L AS all_bad")
    levels = domains.join(suffixes, "suffix")
    weight = {
        "suffix": _prior_weight(suffixes.withColumnsRenamed({"suffix_known": "known", "suffix_bad": "bad"}), "all"),
        "domain": _prior_weight(levels.withColumnsRenamed({"domain_known": "known", "domain_bad": "bad"}), "suffix"),
        "host": _prior_weight(hosts.join(domains.drop("suffix"), "domain"), "domain")}

    levels = levels.withColumns({"all_share": F.lit(float(overall)), "all_variance": F.lit(0.0)})
    for level, parent in (("suffix", "all"), ("domain", "suffix")):
        levels = _posterior(levels, level, parent, weight[level])
    hosts = hosts.withColumnsRenamed({"known": "host_known", "bad": "host_bad"}).join(
        levels.select("suffix", "domain", "domain_share", "domain_variance"), ["suffix", "domain"])
    return _posterior(hosts, "host", "domain", weight["host"]).selectExpr(
        "host", "host_known AS known", "host_bad AS bad", "host_share AS share",
        f"host_share - {DEVIATIONS}D * sqrt(host_variance) AS low_share")


def judge_urls(pages: DataFrame, rules: DataFrame, most_bad: float = MOST_BAD) -> DataFrame:
    """``page_id, host, path, rule, verdict, low_share`` for each row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all hosts
    below it where the page's path starts with the rule's; the longest one decides, and
    of equal ones ``block``. Reputation decides all other pages. Its known outcomes are the pages
    of hosts that some rule fits: bad ones are blocked by a rule, and all others were
    left alone by whoever wrote the rules. Pages without a host are judged together
    as one. Null and malformed URLs have an empty host and path; repeated rows each get a
    verdict; other columns are ignored; an empty table gives no rows.

    Only hosts are shuffled and compared with rules; pages get what is known of their host.
    """
    place = url_place("url")
    placed = pages.selectExpr("page_id", *(f"{sql} AS {name}" for name, sql in place.items()))
    ruled = stored(fitting_rules(placed.select("host").distinct(), rules), "host-rules")
    decided = placed.join(ruled, "host", "left").withColumn(
        "own", F.expr("get(filter(rules, r -> startswith(path, r.path)), 0)"))
    outcomes = decided.groupBy("host").agg(
        F.count("rules").alias("known"), F.count_if(F.expr(f"own.verdict = '{BLOCK}'")).alias("bad"))
    known = stored(reputations(outcomes), "host-reputations")
    judged = decided.join(known.select("host", "low_share"), "host")
    return judged.selectExpr("page_id", "host", "path", "own.rule AS rule",
                             f"coalesce(own.verdict, if(low_share > {most_bad}D, '{BLOCK}', '{ALLOW}')) AS verdict", "low_share")
