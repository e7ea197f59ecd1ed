"""Judge pages by site rules, then by the reputation of their host.

Some pages carry an outcome: 1 if the page proved bad, 0 if it was fine. A
host's share of bad pages is an empirical-Bayes estimate: the host's own
outcomes are added to a beta prior centred on its registered domain's estimate,
which leans on its suffix's, which leans on the whole table's. How strongly a
level leans on the one above follows from how much its groups really differ.
A host without outcomes takes what its domain and suffix tell.
A host is blocked only if the lower posterior bound of its share is high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.storage import checkpoint

LEVELS = ("suffix", "domain", "host")
# Second labels under which country-code registries hand out names, as in co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gv", "ltd", "mil", "ne", "net", "nhs", "nom", "or",
                   "org", "plc", "sch")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def site_names(host: Column, shared: tuple[str, ...] = ()) -> tuple[Column, Column]:
    """Suffix and registered domain of a host, without port and user name.

    The suffix is the last label, or the last two if they are a country code of two letters
    behind one of ``REGISTRY_LABELS``. Names in ``shared`` (hosts that
    unrelated sites share, such as ``blogs.example``) are suffixes too. The registered domain has
    one label more. An IPv4 address is its own domain, below the suffix ``ip``.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    registry = rf"(?:^|\.)((?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}})$"
    suffix = F.when(F.rlike(name, F.lit(registry)), F.regexp_extract(name, registry, 1)
                    ).otherwise(F.substring_index(name, ".", -1))
    for ending in sorted(shared, key=len):
        suffix = F.when((name == ending) | F.endswith(name, F.lit(f".{ending}")), ending).otherwise(suffix)
    labels, more = F.split(name, r"\."), F.size(F.split(suffix, r"\.")) + 1
    address = F.rlike(name, F.lit(r"^\d+\.\d+\.\d+\.\d+$"))
    return F.when(address, "ip").otherwise(suffix), F.when(address, name).otherwise(
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - more, F.lit(0)) + 1, more), "."))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path, such as ``example.com/en/``) that fits, or null.

    A rule fits its host and all hosts below it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(
            path, F.lit(slash + rule_path))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_reputation(pages: DataFrame, bound_errors: float = 2.0, shared: tuple[str, ...] = ()) -> DataFrame:
    """``host``, ``bad_share`` and its lower ``bound`` for every host.

    ``pages`` has ``host`` and ``outcome`` (1 bad, 0 fine, null unknown). Domain
    and suffix are those of ``site_names``. The bound lies ``bound_errors``
    posterior standard deviations below the estimate; they hold the uncertainty of
    the levels above as far as the estimate leans on them. Outcomes are summed
    per host before anything is joined.
    """
    suffix, domain = site_names(F.col("host"), shared)
    hosts = checkpoint(pages.groupBy("host")
                       .agg(F.count("outcome").alias("n"), F.coalesce(F.sum("outcome"), F.lit(0)).alias("bad"))
                       .withColumns({"domain": domain, "suffix": suffix}))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = ((total.bad or 0) + 1) / ((total.n or 0) + 2)
    known = hosts.withColumns({"share": F.lit(share), "variance": F.lit(share * (1 - share) / ((total.n or 0) + 3))})
    for level in LEVELS:
        above = LEVELS[:LEVELS.index(level)]
        groups = known.groupBy(*above, level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                                                  F.first("share").alias("prior"), F.first("variance").alias("above"))
        surplus = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / (F.col("prior") * (1 - F.col("prior")))
        spread = groups.agg(F.sum(surplus - F.col("n")).alias("more"),
                            F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs")).first()
        correlation = min(max((spread.more or 0.0) / (spread.pairs or 1), 1e-4), 0.99)
        strength = 1 / correlation - 1
        share = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        variance = (share * (1 - share) / (F.col("n") + strength + 1)
                    + F.col("above") * F.pow(strength / (F.col("n") + strength), 2))
        if level == "host":
            return groups.select("host", share.alias("bad_share"),
                                 (share - bound_errors * F.sqrt(variance)).alias("bound"))
        known = known.drop("share", "variance").join(
            groups.select(*above, level, share.alias("share"), variance.alias("variance")), [*above, level])


def judge_urls(pages: DataFrame, rules: dict[str, str], worst_share: float = 0.5,
               shared: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``pages`` has ``url`` and ``outcome``. A page that no rule fits is blocked
    if its host's bound exceeds ``worst_share``, whether or not the host has outcomes
    of its own. ``shared`` names hosts whose subdomains are unrelated sites. URLs without a host are allowed, as are null URLs. Added columns replace input columns of the same
    name. Only hosts to be blocked are joined with the pages.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.withColumns({"host": host, "path": path})
    judged = parted.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = (host_reputation(parted, shared=shared).where((F.col("bound") > worst_share) & (F.col("host") != ""))
               .select(F.col("host").alias("_blocked")))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    return (judged.join(blocked, F.col("host") == F.col("_blocked"), "left")
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("_blocked").isNull(), "allow").otherwise("block")))
            .drop("_blocked"))
