"""URL filters: fixed rules first, then templates of paths learned per host.

The paths of a host form a tree. Segment by segment, those too rare to stand for a part
of the site (ids, titles) become a wildcard, and branches whose labelled pages are
blocked about as often as those of their parent are merged under one name. Pages under
one template share a verdict: it is blocked when most of its pages carry a label and
the blocked share of these, smoothed towards that of all pages, is high.

Defined results: a null URL or one without `://` has an empty host and path and fits no
rule; a template without labelled pages is allowed; repeated rows are judged alike; an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from counterwatch.llm.tables import stored

# (verdict, host, path): a rule fits its host and all subdomains, and paths that begin with its own.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
# Words of host names that label a page as one to block.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
DEPTH = 4  # path segments that a template tells apart
MIN_SHARE = 0.05  # of its parent's pages, for a segment to keep its name
MIN_PAGES = 5
PRIOR_PAGES = 2.0  # weight of the overall blocked share
MIN_PURITY = 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct(verdict, rule); null if none does."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in longest])


def templates(pages: DataFrame) -> DataFrame:
    """Add `template` to pages (page_id, host, path, bad): host and generalised path.

    bad: 1 for pages labelled as blocked, 0 for allowed ones, null for the rest.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    placed = pages.withColumns({"_segments": F.slice(segments, 1, DEPTH), "_more": F.size(segments) > DEPTH, "template": F.col("host")})
    for level in range(DEPTH):
        placed = placed.withColumn("_segment", F.get("_segments", F.lit(level)))
        count = [F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("blocked")]
        branches = placed.where("_segment is not null").groupBy("template", "_segment").agg(*count)
        parents = branches.groupBy("template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "blocked")])
        share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
        apart = F.abs(F.col("blocked") / F.col("labelled") - F.col("all_blocked") / F.col("all_labelled"))
        alike = (F.col("labelled") > 0) & (apart <= 2 * F.sqrt(share * (1 - share) / F.col("labelled")))
        named = (branches.join(parents, "template").where((F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("all_n")))
                 .select("template", "_segment", F.when(alike, F.lit("{like others}")).otherwise(F.col("_segment")).alias("_name")))
        name = F.when(F.col("_segment").isNotNull(), F.coalesce("_name", F.lit("*")))
        placed = placed.join(named, ["template", "_segment"], "left").withColumn("template", F.concat_ws("/", "template", name)).drop("_name", "_segment")
    return placed.withColumn("template", F.when(F.col("_more"), F.concat("template", F.lit("/**"))).otherwise(F.col("template"))).drop("_segments", "_more")


def judge_urls(pages: DataFrame, rules=RULES, blocked_words=BLOCKED_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every page.

    Pages are labelled by the rule they fit or by a word of their host's name.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    word = reduce(lambda a, b: a | b, [F.array_contains(F.split("host", "[.-]"), w) for w in blocked_words], F.lit(False))
    labelled = ruled.withColumn("bad", F.when(word | (F.col("_rule.verdict") == "block"), 1).when(F.col("_rule").isNotNull(), 0))
    placed = stored(templates(labelled), "templates")
    counts = placed.groupBy("template").agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("blocked"))
    overall = placed.agg(F.coalesce(F.avg("bad"), F.lit(0.0)).alias("share")).first()["share"]
    purity = (F.col("blocked") + PRIOR_PAGES * overall) / (F.col("labelled") + PRIOR_PAGES)
    judged = counts.select("template", purity.alias("purity"), (2 * F.col("labelled") > F.col("n")).alias("known"))
    learned = F.when(F.col("known") & (F.col("purity") >= MIN_PURITY), "block").otherwise("allow")
    return placed.join(judged, "template").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "template", "purity")
