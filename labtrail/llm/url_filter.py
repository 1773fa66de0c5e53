"""Allow and block decisions for web pages, shared by the addresses of one page.

Explicit rules decide first.  An address without a rule takes the decision of
its aliases: redirects and canonical links join addresses into components, and
a component with a blocked member is blocked unless a member is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.components import connected_components
from labtrail.llm.text import lower_ascii, text_or_empty

CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (name, verdict), or null.

    Of equally long rules, allow comes before block, then the first by name.
    The policy is a short list that is written into the plan.
    """
    order = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow", r.name))
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in order
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<name:string,verdict:string>"))


def address(url: Column) -> Column:
    """An address without what never names another page: fragment, tracking parameters, host case."""
    plain = F.regexp_replace(url, r"(?s)#.*$", "")
    plain = F.regexp_replace(plain, r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*(?:&|$)", "")
    plain = F.regexp_replace(plain, r"[?&]$", "")
    return F.concat(F.lit("//"), url_host(plain), F.regexp_replace(plain, r"(?s)^.*?://[^/?#]*", ""))


def resolved(target: Column, url: Column) -> Column:
    """The full URL that ``target`` means on the page ``url``; null if that is the page itself or no web address."""
    path = url_path(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)", 1))
    joined = F.when(target.startswith("/"), target).otherwise(F.concat(folder, target))
    # A dot segment at the end names a folder.
    steps = F.split(F.regexp_replace(F.regexp_extract(joined, r"(?s)^[^?#]*", 0), r"/(\.\.?)$", "/$1/"), "/")

    def walk(done: Column, step: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    walked = F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.array(F.lit("")), walk)
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|$)"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(root, path, target))
        .otherwise(F.concat(root, F.array_join(walked, "/"), F.regexp_extract(joined, r"(?s)^[^?#]*(.*)$", 1)))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges between an address and those that its page names as canonical or sends visitors to."""

    def targets(tag: str, target: str) -> Column:
        return F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, target, 1))

    return (
        pages.select(F.col(url_col).alias("url"), text_or_empty(html_col).alias("html"))
        .where(F.col("url").contains("://") & F.col("html").rlike(r"(?i)canonical|refresh"))
        .select("url", F.explode(F.concat(targets(CANONICAL_TAG, HREF), targets(REFRESH_TAG, REFRESH_URL))).alias("to"))
        .select(address(F.col("url")).alias("src"), address(resolved(F.col("to"), F.col("url"))).alias("dst"))
        .where("dst is not null")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """A verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``by_alias``.

    ``redirects`` (columns ``src`` and ``dst``, URLs) adds observed redirects to
    the links that the pages declare.  A page with a rule gets the rule's verdict.
    Any other page is blocked if an alias is blocked by rule and none is allowed
    by rule (``by_alias`` is then true), and allowed otherwise.  A null URL, or one
    without ``://``, has an empty host and path, fits no rule and has no alias.
    Repeated rows are judged alike.
    """
    url = F.col("url")
    judged = (
        pages.select(F.col(id_col).alias("page_id"), text_or_empty(url_col).alias("url"))
        .select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    )
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(
            redirects.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst"))
        )
    members = connected_components(links)
    # Addresses that no page has (a redirect's target) are judged by the rules as well.
    at = F.concat(F.lit("x:"), F.col("node"))
    blocked = (
        members.withColumn("verdict", matching_rule(url_host(at), url_path(at), rules)["verdict"])
        .groupBy("component")
        .agg(
            F.max((F.col("verdict") == "block").cast("int")).alias("block"),
            F.max((F.col("verdict") == "allow").cast("int")).alias("allow"),
        )
        .where("block = 1 and coalesce(allow, 0) = 0")
    )
    aliases = members.join(blocked, "component", "left_semi").select(F.col("node").alias("address"))
    open_address = F.when(F.col("fit").isNull() & (F.col("host") != ""), address(url))
    return (
        judged.withColumn("address", open_address)
        .join(aliases.withColumn("by_alias", F.lit(True)), "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.name").alias("rule"),
            F.coalesce("fit.verdict", F.when(F.col("by_alias"), "block").otherwise("allow")).alias("verdict"),
            F.coalesce("by_alias", F.lit(False)).alias("by_alias"),
        )
    )
