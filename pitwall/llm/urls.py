"""URL filtering with many pattern rules.

Each rule is a regular expression that needs some literal tokens in the URL. It is
filed under the rarest of them, counted over all URLs; a URL's own tokens fetch the
rules filed under them, and only those run. Site rules (a host with its subdomains and
a path prefix) come first, the longest that fits decides; failing these, general
patterns for unwanted sites do; failing those, the URL is allowed. Long rule lists in the
common filter syntax can be read from a table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import read_table

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_TOKEN = re.compile("[a-z0-9]+")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against host and path from their start; every URL that it
    matches holds all of ``tokens`` as whole tokens (runs of a-z and 0-9). ``site`` names
    a site rule and is None for a general pattern."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: str | None = None


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start as in ``site``
    (``example.org/en/``)."""
    host, slash, path = site.partition("/")
    complete = re.sub("[A-Za-z0-9]+$", "", path)  # the last token may go on in a URL
    return Rule(verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                tuple(_TOKEN.findall(f"{host}/{complete}".translate(_LOWER))), site)


def host_word_rule(verdict: str, words: str) -> Rule:
    """A general pattern: words joined by dots or hyphens somewhere in the host."""
    tokens = tuple(words.split())
    return Rule(verdict, rf"(?:[^/]*[.-])?{'[.-]'.join(map(re.escape, tokens))}(?:[.-][^/]*)?(?:/|$)",
                tokens)


def filter_rule(line: str) -> Rule | None:
    """A general pattern from a line of a filter list; None for comments, headings and blanks.

    ``||`` stands for the start of a host or of a part of it, ``|`` at the end for the end of the
    path, ``*`` for anything and ``^`` for a separator or the end. ``@@`` makes an exception, which
    allows. Letter case doesn't count. Lines with options or other anchors raise ValueError, as
    they depend on more than host and path.
    """
    text = line.strip()
    if not text or text[0] in "![":
        return None
    verdict, text = ("allow", text[2:]) if text.startswith("@@") else ("block", text)
    starts, ends = text.startswith("||"), text.endswith("|")
    body = text[2 * starts:len(text) - ends]
    if not body or "$" in body or "|" in body or "#" in body or "?" in body or "://" in body:
        raise ValueError(f"not a filter of hosts and paths: {line!r}")
    special = {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}
    pattern = "".join(special.get(c) or re.escape(c) for c in body)
    # A token counts where it can't go on in a URL.
    bounded = f"{'|' if starts else '*'}{body}{'|' if ends else '*'}".translate(_LOWER)
    return Rule(verdict, rf"(?ais:{r'(?:[^/]*\.)?' if starts else '.*?'}{pattern}{r'\Z' if ends else ''})",
                tuple(re.findall("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", bounded)))


def read_rules(lines: DataFrame, most: int = 1_000_000) -> tuple[Rule, ...]:
    """The rules of a table of filter lines (column ``line``), each once. Every task holds them
    all, so more than ``most`` lines raise ValueError."""
    found = lines.select("line").where("line is not null").distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} filter lines")
    return tuple(rule for rule in map(filter_rule, sorted(r["line"] for r in found)) if rule)


#: Sites that are taken or left whatever the general patterns say.
SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"),
              site_rule("block", "example.org/en/1"), site_rule("allow", "com/fr/"),
              site_rule("block", "com/de/"))
#: Host words of gambling, advertising, spam, pharmacy and adult sites.
UNWANTED_HOSTS = tuple(host_word_rule("block", words) for words in (
    "casino", "poker", "free bets", "slots", "ads", "adserver", "track", "spam", "link farm",
    "cheap pills", "viagra", "payday loans", "adult", "porn", "xxx", "sex", "escort"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = _PARTS.search(url or "")
    return (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")


def url_tokens(host: str, path: str) -> set[str]:
    return set(_TOKEN.findall(f"{host}/{path.translate(_LOWER)}"))


def token_counts(urls: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """In how many URLs of the column ``url`` each token of a rule stands; bounded by the rules."""
    wanted = {t for r in rules for t in r.tokens}

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def tokens(column: pa.Array) -> pa.Array:
        return pa.array([sorted(wanted & url_tokens(*split_url(u))) for u in column.to_pylist()],
                        pa.list_(pa.string()))

    counted = urls.select(F.explode(tokens("url")).alias("token")).groupBy("token").count()
    return {r["token"]: r["count"] for r in counted.collect()}


def file_rules(rules: tuple[Rule, ...], counts: dict[str, int]) -> dict[str | None, list[int]]:
    """Rule numbers by their rarest token; None holds rules that need no token."""
    filed = defaultdict(list)
    for number, rule in enumerate(rules):
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)].append(number)
    return dict(filed)


def judge_url(url: Column, rules: tuple[Rule, ...], filed: dict[str | None, list[int]]) -> Column:
    """(host, path, rule, verdict, pattern) of a URL column."""
    names = ["host", "path", "rule", "verdict", "pattern"]

    @F.arrow_udf(T.StructType([T.StructField(n, T.StringType()) for n in names]))
    def verdicts(column: pa.Array) -> pa.Array:
        compiled = cache(lambda number: re.compile(rules[number].pattern))

        def judged(url: str | None) -> dict:
            host, path = split_url(url)
            candidates = [n for t in (None, *url_tokens(host, path)) for n in filed.get(t, ())]
            fitting = [rules[n] for n in candidates if compiled(n).match(host + path)]
            best = max(fitting, key=lambda r: (r.site is not None, len(r.site or ""), r.verdict == "allow", r.pattern),
                       default=Rule("allow", "", ()))
            return dict(zip(names, (host, path, best.site, best.verdict, best.pattern or None)))

        return pa.array([judged(u) for u in column.to_pylist()],
                        pa.struct([(n, pa.string()) for n in names]))

    return verdicts(url)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + UNWANTED_HOSTS) -> DataFrame:
    """One row (page_id, host, path, rule, verdict, pattern) per page.

    ``rule`` is the deciding site rule, null where a general pattern or none decides;
    ``pattern`` is the deciding expression. Of general patterns that fit, exceptions
    come first, then the last in text order. Null URLs and those without ``://`` have an empty host and path
    and are allowed. Repeated rows stay; other columns are not read.
    """
    filed = file_rules(rules, token_counts(pages.select("url"), rules))
    return (pages.select("page_id", judge_url(F.col("url"), rules, filed).alias("judged"))
            .select("page_id", "judged.*"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of the pages table."""
    return filter_urls(read_table(spark, folder, "pages"))
