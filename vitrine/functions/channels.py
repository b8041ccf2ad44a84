"""Traffic channel rules of the shop reports.

Each rule set is an ordered list of ``(label, condition)``; :func:`classify` gives every visit the
label of the first condition that holds. The rule sets disagree with each other on purpose — each
report defines its channels its own way — so all are kept. UTM source and campaign are compared
ignoring letter case (the raw data mixes ``GSearch`` and ``gsearch``); referrers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Referrers of the two search engines, as they appear in http_referer.
GSEARCH_REFERER = "https://www.gsearch.com"
BSEARCH_REFERER = "https://www.bsearch.com"
SEARCH_REFERERS = (GSEARCH_REFERER, BSEARCH_REFERER)


def source() -> Column:
    """utm_source in lower case (null stays null)."""
    return F.lower(F.col("utm_source"))


def campaign() -> Column:
    """utm_campaign in lower case (null stays null)."""
    return F.lower(F.col("utm_campaign"))


def referer() -> Column:
    return F.col("http_referer")


def classify(rules: Sequence[tuple[str, Column]], otherwise: str | None = None) -> Column:
    """Label of the first rule whose condition holds, else ``otherwise`` (null by default)."""
    if not rules:
        return F.lit(otherwise).cast("string")
    label, cond = rules[0]
    out = F.when(cond, F.lit(label))
    for label, cond in rules[1:]:
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise).cast("string"))


def is_organic() -> Column:
    """No paid click, but a referring site."""
    return source().isNull() & referer().isNotNull()


def is_direct() -> Column:
    """No paid click and no referring site: the address was typed in."""
    return source().isNull() & referer().isNull()


def source_channel_rules() -> list[tuple[str, Column]]:
    """gsearch and bsearch by UTM source, organic, direct; other sources get no label."""
    return [
        ("gsearch", source() == "gsearch"),
        ("bsearch", source() == "bsearch"),
        ("organic", is_organic()),
        ("direct", is_direct()),
    ]


def search_type_rules() -> list[tuple[str, Column]]:
    """Direct whenever there is no referrer (whatever the source), then organic per engine."""
    return [
        ("direct_type_in", referer().isNull()),
        ("gsearch_organic", (referer() == GSEARCH_REFERER) & source().isNull()),
        ("bsearch_organic", (referer() == BSEARCH_REFERER) & source().isNull()),
    ]


def channel_group_rules() -> list[tuple[str, Column]]:
    """The channel portfolio: organic search, paid nonbrand, paid brand, direct, paid social."""
    return [
        ("organic_search", source().isNull() & referer().isin(*SEARCH_REFERERS)),
        ("paid_nonbrand", campaign() == "nonbrand"),
        ("paid_brand", campaign() == "brand"),
        ("direct_type_in", is_direct()),
        ("paid_social", source() == "socialbook"),
    ]


def source_channel() -> Column:
    return classify(source_channel_rules())


def search_type() -> Column:
    return classify(search_type_rules(), otherwise="others")


def channel_group() -> Column:
    return classify(channel_group_rules())


def traffic_channel() -> Column:
    """Like :func:`source_channel`, with every other visit labelled ``other``."""
    return classify(source_channel_rules(), otherwise="other")
