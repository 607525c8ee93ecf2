"""Allow or block pages by rules on their addresses, also under other addresses of the same page.

A page may be reached by many addresses: redirects and canonical links say which
belong together. A block holds for all of them, unless one is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.components import connected_components
from cabcarbon.llm.storage import for_join, stored

#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"

CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*(?:\"[^\">]*\bcanonical\b|'[^'>]*\bcanonical\b|canonical\b)[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def after_scheme(url: Column) -> Column:
    """What follows the first ://, or an empty text."""
    place = F.instr(url, "://")
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The part after :// up to a slash, question mark or number sign, in lower case."""
    return F.coalesce(ascii_lower(F.regexp_extract(after_scheme(url), r"^([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to a question mark or number sign."""
    return F.coalesce(F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_extract(after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&)({TRACKING})=[^&]*", "")
    return F.concat_ws("?", F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", "")), F.nullif(F.ltrim(query, F.lit("&")), F.lit("")))


def target_of(link: Column, host: Column, path: Column) -> Column:
    """The whole address that a link means on the page with this host and path.

    Null for a place in the same page and for what is no web address, such as mailto:.
    """
    own, rest = (F.regexp_extract(link, r"^([^?#]*)(.*)", group) for group in (1, 2))
    folder = F.regexp_replace(path, r"[^/]*$", "")
    whole = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))

    def follow(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    steps = F.aggregate(F.split(F.regexp_replace(whole, "^/", ""), "/"), F.array().cast("array<string>"), follow)
    target = F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
    target = target.when(link.startswith("#") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
    return target.otherwise(F.concat(F.lit("http://"), host, F.lit("/"), F.array_join(steps, "/"), rest))


def linked_addresses(pages: DataFrame) -> DataFrame:
    """The whole addresses that the pages' canonical links and refresh tags name: columns url and link."""
    tags = ((CANONICAL_TAG, HREF), (REFRESH_TAG, REFRESH_URL))
    links = [F.regexp_extract(F.regexp_extract("html", tag, 0), target, 1) for tag, target in tags]
    linked = pages.where(F.instr("url", "://") > 0).select("url", F.explode(F.array(*links)).alias("link")).where("link != ''")
    link = F.replace(F.col("link"), F.lit("&amp;"), F.lit("&"))
    target = target_of(link, host_of(F.col("url")), path_of(F.col("url")))
    return linked.select("url", target.alias("link")).where("link is not null")


def longest_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address, as the columns key, rule and verdict.

    `addresses` has key, host and path. A rule fits its host and all subdomains
    if the path starts with the rule's. Of equally long rules, allow wins.
    """
    labels = F.split("host", r"\.")
    places = F.sequence(F.lit(1), F.size(labels))
    ends = F.transform(places, lambda place: F.array_join(F.slice(labels, place, F.size(labels)), "."))
    wanted = addresses.select("key", "path", F.explode(F.array_distinct(ends)).alias("rule_host"))
    # A short list of rules travels to the addresses; a long one is joined by host.
    rules = for_join(rules)
    fitting = wanted.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return fitting.groupBy("key").agg(best.alias("best")).select("key", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """A verdict for each page: allow or block.

    `pages` has page_id, url and html; `rules` has rule_host, rule_path and
    verdict. The longest rule that fits an address decides on it. An address
    without a rule is blocked if another address of the same page is, also one
    that no page has, unless one of them is allowed by a rule; without any rule it is allowed. A null
    address, or one without ://, has an empty host and path, belongs to no
    other and is allowed. Rows come back as often as they went in.
    """
    url = F.col("url")
    judged = pages.select("page_id", F.xxhash64("url").alias("key"), host_of(url).alias("host"), path_of(url).alias("path"))
    linked = stored(linked_addresses(pages))
    named = linked.select(F.col("link").alias("url"))
    # Rules decide on linked addresses, too, whether or not they are pages here.
    others = named.select(F.xxhash64("url").alias("key"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = stored(longest_rule(judged.select("key", "host", "path").unionAll(others).distinct(), rules))

    # Every address belongs with its plain form, and that with the plain forms of those that the page names.
    plain = F.xxhash64(plain_address(url))
    own = pages.select("url").unionAll(named).where(F.instr("url", "://") > 0).select(F.xxhash64("url").alias("a"), plain.alias("b"))
    edges = own.unionAll(linked.select(plain.alias("a"), F.xxhash64(plain_address(F.col("link"))).alias("b")))
    groups = stored(connected_components(edges)).withColumnRenamed("node", "key")

    found = groups.join(ruled, "key").groupBy("component")
    shared = found.agg(F.max(F.col("verdict") == "allow").alias("allowed"))
    shared = groups.join(shared, "component").select("key", F.when(F.col("allowed"), "allow").otherwise("block").alias("shared"))
    verdict = F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")
    return judged.join(ruled, "key", "left").join(shared, "key", "left").select("page_id", "host", "path", "rule", verdict)
