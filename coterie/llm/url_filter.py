"""URL filtering with an inverted index of pattern rules. Uses only built-in Spark functions.

Each rule is indexed by its least frequent literal token in the input URLs. URLs are joined to the
index on their tokens, and only the resulting candidate rules have their regexes evaluated, so the
cost per URL is nearly independent of the number of rules.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coterie.llm.rows import left_join_by_key, literal_table
from coterie.llm.text import lower_ascii, null_to_empty, words
from coterie.operators.joins import skew_safe_join
from coterie.scratch import snapshot

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Sentinel token added to every URL; it is the index key for rules with no literal token.
_ANY_TOKEN = ""
_SUBDOMAIN_PATTERN = r"(?:[^/?]*?\.)??"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9_.%-]|\z)"
_PATTERN_TIER, _SITE_TIER = range(2)
_RULE_SCHEMA = (
    "name string, action string, regex string, tokens array<string>, tier int"
)


class UrlRule(NamedTuple):
    """A ``regex`` over host, path and query that can only match URLs containing all ``tokens``."""

    name: str
    action: str
    regex: str
    tokens: list[str]
    tier: int


def _build_rule(
    name: str, action: str, regex: str, wildcard_pattern: str, tier: int
) -> UrlRule:
    """Validate ``action`` and build a rule, taking its required tokens from ``wildcard_pattern``.

    Tokens adjacent to a ``*`` are skipped, since they may be part of a longer token in the URL.
    """
    if action not in (ALLOW, BLOCK):
        raise ValueError(
            f"the action of {name!r} must be {ALLOW!r} or {BLOCK!r}, got {action!r}"
        )
    tokens = re.findall(r"[A-Za-z0-9*]+", wildcard_pattern)
    return UrlRule(
        name,
        action,
        regex,
        sorted({token.lower() for token in tokens if "*" not in token}),
        tier,
    )


def site_rule(action: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule matching a lowercase ``host`` and its subdomains, with ``path`` as path prefix."""
    if not path.startswith("/") or "?" in path:
        raise ValueError(f"a path starts with '/' and has no query, got {path!r}")
    name = host + path
    return _build_rule(
        name, action, f"^{_SUBDOMAIN_PATTERN}{re.escape(name)}", f"{name}*", _SITE_TIER
    )


def pattern_rule(action: str, pattern: str) -> UrlRule:
    """Build a rule that matches anywhere in the host, path and query, ignoring ASCII case.

    The syntax follows ad-block filter lists: ``*`` matches any text and ``^`` matches a separator
    or the end of the URL. A leading ``||`` anchors the pattern to the start of the host or of a
    parent domain, and a trailing ``|`` anchors it to the end.
    """
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = pattern.removeprefix("||").removesuffix("|")
    first, *rest = (
        re.escape(part).replace(r"\^", _SEPARATOR_PATTERN) for part in body.split("*")
    )
    *leading, last = (_SUBDOMAIN_PATTERN if host_anchored else ".*?") + first, *(
        f".*?{part}" for part in rest
    )
    # Atomic groups prevent backtracking. This is safe because the earliest match of each part
    # leaves the longest suffix for the remaining parts.
    atomic_groups = "".join(f"(?>{part})" for part in leading)
    regex = f"(?is)^{atomic_groups}{last}" + (r"\z" if end_anchored else "")
    wildcard_pattern = (
        ("" if host_anchored else "*") + body + ("" if end_anchored else "*")
    )
    return _build_rule(pattern, action, regex, wildcard_pattern, _PATTERN_TIER)


# URL patterns for pages that rarely contain prose: accounts, shopping, listings, assets, ads, spam.
_LOW_VALUE_PATTERNS = """
    /login^ /logout^ /signin^ /signup^ /register^ /password-reset^ /wp-login.php /wp-admin/
    /cart^ /checkout^ /wishlist^ ^add-to-cart= ^sessionid= ^jsessionid= ^phpsessid=
    /search?* /tag/*/page/ /calendar/*^month= ^replytocom= ^action=edit^ ^share= /xmlrpc.php
    /feed/| /sitemap*.xml| /robots.txt| /cgi-bin/ /cdn-cgi/
    .css| .js| .jpg| .jpeg| .png| .gif| .svg| .ico| .mp3| .mp4| .zip| .exe| .apk| .torrent|
    ||ads. ||adserver. ||tracker. ||pixel. /banner/*/click^ /affiliate/ /redirect?*url=
    ^casino^ ^porn^ ^xxx^ /payday-loans^ /free-spins^ /keygen^
"""
LOW_VALUE_RULES = tuple(
    pattern_rule(BLOCK, pattern) for pattern in _LOW_VALUE_PATTERNS.split()
)


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Return the ASCII-lowercased host, path and query; all empty if null or missing ``://``."""
    host, path, query = (
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return lower_ascii(host), path, query


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    Site rules take precedence over pattern rules. Within a tier, the longest rule is preferred,
    then a blocking rule, then the last by name. If no rule matches, as with a null URL, the verdict
    is ``default``. URLs are never truncated, and matching takes linear time per rule. Existing
    columns with the same names are overwritten.
    """
    spark = pages.sparkSession
    host, path, query = split_url("url")
    url_key = F.concat(host, path, query)
    tokens = F.array_append(
        F.array_distinct(words(lower_ascii("key"), _TOKEN_PATTERN)), _ANY_TOKEN
    )
    url_tokens = pages.select(url_key.alias("key")).withColumn(
        "token", F.explode(tokens)
    )

    # Materialize both tables so that Spark broadcasts them only if they are actually small.
    rule_table = snapshot(
        literal_table(spark, (rule._asdict() for rule in rules), _RULE_SCHEMA)
    )
    rule_index = snapshot(
        index_rules(rule_table.frame, url_tokens), replaces=rule_table
    )

    candidates = skew_safe_join(url_tokens, rule_index.frame, "token")
    matches = candidates.filter(F.regexp_instr("key", F.col("regex")) > 0)
    precedence = F.struct(
        "tier", F.length("name"), F.col("action") == BLOCK, "name", "action"
    )
    best_matches = matches.groupBy("key").agg(F.max(precedence).alias("winner"))
    verdicts = best_matches.selectExpr(
        "key", "winner.name AS rule", "winner.action AS verdict"
    )
    labeled_pages = left_join_by_key(
        pages.withColumns({"host": host, "path": path}), url_key, verdicts
    )
    return labeled_pages.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its least frequent token in ``url_tokens``."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _ANY_TOKEN}
    )
    matched_tokens = skew_safe_join(
        url_tokens.select("token"), rule_tokens.select("token").distinct(), "token"
    )
    rule_token_counts = skew_safe_join(
        rule_tokens, matched_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min_by(
        "token", F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    )
    return rule_token_counts.groupBy("name", "action", "regex", "tier").agg(
        rarest_token.alias("token")
    )
