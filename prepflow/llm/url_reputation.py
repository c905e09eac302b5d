"""URL filter by host reputation.

Pages with a known outcome (good or bad) tell how far their host can be
trusted. Few hosts have many such pages, so a host's rate is shrunk towards
that of its registered domain, the domain's towards its suffix, and the
suffix's towards all pages: each level is the beta prior of the next, and the
data say how much the members of a level differ. Every page counts once: what a
domain tells about a host comes from its other hosts only, and so on upwards. A
host is blocked if even the upper bound of its posterior rate of good pages is
low.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

# A host is blocked if its rate of good pages is below this with the certainty
# of BOUND standard deviations.
LEAST_GOOD = 0.5
BOUND = 2.0

# Public suffixes of two labels, such as co.uk and com.au; any other suffix is the last label.
LONG_SUFFIX = r"^(?:ac|co|com|edu|go|gob|gov|ne|net|or|org)\.[a-z]{2}$"

# Correlation of two pages of one member that is assumed where few members can tell, and its limits.
USUAL_LIKENESS = 0.1
LEAST_LIKENESS, MOST_LIKENESS = 0.0001, 0.5

# Rates stay this far from 0 and 1, where a beta prior would have no variance.
ALMOST = 1e-9


def url_host(url: Column) -> Column:
    """The part from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix_and_domain(host: Column, long_suffix: str) -> tuple[Column, Column]:
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).rlike(long_suffix)
    return F.when(long, last(2)).otherwise(last(1)), F.when(long, last(3)).otherwise(last(2))


def _likeness(members: DataFrame, parent: str | None) -> float:
    """Correlation of two pages of one member, beyond what its parent's rate explains.

    ``members`` have ``n`` pages, ``k`` of them good. Two pages of one member are
    both good more often than two pages of different members of a parent; the
    ratio of that excess to the variance of a single page is the correlation.
    """
    n, k = F.col("n"), F.col("k")
    sums = (members.where("n >= 2").groupBy(*[parent] if parent else [])
            .agg(F.count("*").alias("m"), F.sum(k / n).alias("x"), F.sum(F.pow(k / n, 2)).alias("xx"),
                 F.sum(k * F.greatest(k - 1, F.lit(0)) / (n * (n - 1))).alias("same")).where("m >= 2"))
    m = F.col("m")
    different = (F.pow("x", 2) - F.col("xx")) / (m * (m - 1))
    found = sums.agg(F.sum((m - 1) * (F.col("same") / m - different)), F.sum((m - 1) * (F.col("x") / m - different))).first()
    # The usual value counts as much as one pair of members with a rate of one half.
    likeness = ((found[0] or 0.0) + 0.25 * USUAL_LIKENESS) / ((found[1] or 0.0) + 0.25)
    return min(MOST_LIKENESS, max(LEAST_LIKENESS, likeness))


def _weighted(count: str, likeness: float) -> Column:
    """Pages of a member as its parent counts them: many pages of one member tell little more than a few."""
    return F.col(count) / (1 + F.greatest(F.col("n") - 1, F.lit(0)) * likeness)


def host_reputation(outcomes: DataFrame, host_col: str = "host", good_col: str = "good",
                    long_suffix: str = LONG_SUFFIX) -> DataFrame:
    """``host, pages, rate, low, high``: posterior rate of good pages and its bounds.

    ``good_col`` is a boolean. Rows with a null host say nothing; a null outcome
    only names a host to judge, by its domain, suffix or all pages if it has no
    outcome at all. A member's prior has the mean of its parent's posterior; its
    variance adds the doubt about the parent to how much members differ. The
    bounds are ``BOUND`` standard deviations of the beta posterior. Suffixes of
    two labels are those that ``long_suffix`` matches.
    """
    suffix, domain = _suffix_and_domain(F.col("host"), long_suffix)
    hosts = stored(outcomes.select(F.col(host_col).alias("host"), F.col(good_col).cast("long").alias("good"))
                   .where("host is not null")
                   .groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
                   .select("host", suffix.alias("suffix"), domain.alias("domain"), "n", "k"), "hosts")

    def counted(members: DataFrame, likeness: float, *keys: str) -> DataFrame:
        return members.groupBy(*keys).agg(*[F.sum(_weighted(c, likeness)).alias(c) for c in ("n", "k")])

    of_host = _likeness(hosts, "domain")
    domains = stored(counted(hosts, of_host, "suffix", "domain"), "domains")
    of_domain = _likeness(domains, "suffix")
    suffixes = stored(counted(domains, of_domain, "suffix"), "suffixes")
    of_suffix = _likeness(suffixes, None)
    n_all, k_all = (x or 0.0 for x in counted(suffixes, of_suffix).first())

    named = lambda df, level: df.withColumnsRenamed({"n": f"n_{level}", "k": f"k_{level}"})
    inside = lambda df, likeness, level: df.select("*", *[_weighted(c, likeness).alias(f"{c}_in_{level}") for c in ("n", "k")])
    tops = named(inside(suffixes, of_suffix, "all"), "suffix")
    middles = named(inside(domains, of_domain, "suffix"), "domain").join(tops, "suffix")
    rows = named(inside(hosts, of_host, "domain"), "host").drop("suffix").join(middles, "domain")

    # All pages of other suffixes, after one good and one bad page.
    rest = lambda total, own: F.greatest(total - F.col(own), F.lit(0.0))
    n = rest(F.lit(n_all), "n_in_all") + 2
    rows = rows.withColumn("rate", (F.least(rest(F.lit(k_all), "k_in_all"), n - 2) + 1) / n)
    rows = rows.withColumn("variance", F.col("rate") * (1 - F.col("rate")) / (n + 1))
    for level, below, likeness in (("suffix", "domain", of_suffix), ("domain", "host", of_domain), ("host", None, of_host)):
        n = rest(F.col(f"n_{level}"), f"n_in_{level}") if below else F.col("n_host")
        k = F.least(rest(F.col(f"k_{level}"), f"k_in_{level}"), n) if below else F.col("k_host")
        single = F.col("rate") * (1 - F.col("rate"))
        prior = single / (F.col("variance") + (single - F.col("variance")) * likeness) - 1
        rate = (k + F.col("prior") * F.col("rate")) / (n + F.col("prior"))
        rows = rows.withColumn("prior", prior).withColumn("rate", F.greatest(F.lit(ALMOST), F.least(F.lit(1 - ALMOST), rate)))
        rows = rows.withColumn("variance", F.col("rate") * (1 - F.col("rate")) / (n + F.col("prior") + 1))
    spread = BOUND * F.sqrt("variance")
    return rows.select("host", F.col("n_host").alias("pages"), "rate", F.greatest(F.col("rate") - spread, F.lit(0.0)).alias("low"),
                       F.least(F.col("rate") + spread, F.lit(1.0)).alias("high"))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the given rules that fits, or null.

    A rule is ``host/path``; it fits that host and its subdomains, for paths
    that start with its own.
    """
    def fits(rule: str) -> Column:
        at, slash, start = rule.partition("/")
        return ((host == at) | host.endswith("." + at)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return reduce(lambda rest, rule: F.when(fits(rule), F.lit(rule)).otherwise(rest), reversed(ordered),
                  F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``rate``, ``high`` for every page.

    ``outcomes`` has ``host`` and ``good`` of pages with a known outcome. A rule
    decides before the reputation. Hosts without outcomes are judged by their
    domain's, else their suffix's, else all outcomes. A null url has an empty
    host and path.
    """
    named = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    seen = outcomes.select("host", "good").union(named.select("host", F.lit(None).cast("boolean")))
    judged = named.join(host_reputation(seen).select("host", "rate", "high"), "host", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    own = F.when(F.col("high") < LEAST_GOOD, "block").otherwise("allow")
    return (judged.withColumn("rule", rule)
            .withColumn("verdict", own if verdicts is None else F.coalesce(F.try_element_at(verdicts, F.col("rule")), own))
            .select(id_col, "host", "path", "rule", "verdict", "rate", "high"))
