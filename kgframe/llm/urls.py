"""URL filtering by a rule list and by mined association rules.

A list of host and path rules decides the URLs it covers. Those URLs serve as labels: FP-growth
mines the combinations of host labels and path segments that go with a verdict, and the rules
that pass the support, confidence and redundancy tests decide the URLs that the list leaves open.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_VERDICT = "verdict="


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def url_tokens(host: str, path: str) -> list[str]:
    """Distinct tokens: the host's labels and the path's segments."""
    return list(dict.fromkeys([f"host={x}" for x in reversed(host.split(".")) if x] + [f"path={x}" for x in path.split("/") if x]))


class UrlList:
    """Rules ``host/path`` with their verdicts; each also covers the host's subdomains."""

    def __init__(self, rules: dict[str, str]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = defaultdict(list)
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host[host].append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, and its verdict."""
        fits = []
        while host:
            fits += [(rule, verdict) for start, rule, verdict in self.by_host.get(host, ()) if path.startswith(start)]
            host = host.partition(".")[2]
        return max(fits, key=lambda x: (len(x[0]), x[0]), default=None)


@dataclass(frozen=True)
class TokenRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


class TokenRules:
    """Mined rules behind an inverted index from token to the rules that need it.

    stands_for: the token in whose place a rule names another one that the labelled URLs always have with it.
    """

    def __init__(self, rules: Sequence[TokenRule], stands_for: dict[str, str] | None = None):
        self.stands_for = stands_for or {}
        self.rules = sorted(rules, key=lambda r: (-r.confidence, -r.support, r.verdict, sorted(r.tokens)))
        self.index: dict[str, list[int]] = defaultdict(list)
        for i, rule in enumerate(self.rules):
            for token in rule.tokens:
                self.index[token].append(i)

    def judge(self, tokens: Sequence[str]) -> str:
        """Verdict of the most confident rule whose tokens are all there; allow without one."""
        seen: dict[int, int] = defaultdict(int)
        for token in {self.stands_for.get(token, token) for token in tokens}:
            for i in self.index.get(token, ()):
                seen[i] += 1
        full = [i for i, n in seen.items() if n == len(self.rules[i].tokens)]
        return self.rules[min(full)].verdict if full else ALLOW


def _always_together(urls: DataFrame, support: float) -> dict[str, str]:
    """The tokens that stand in exactly the same URLs as another one, with the smallest of these.

    urls: column ``items``, one row a URL. Tokens of the same URLs agree in the number and in two sums of
    these URLs' hashes. Tokens below the support are left out, which bounds the result.
    """
    url = [F.xxhash64(F.lit(seed), "items").cast("decimal(20,0)").alias(f"hash{seed}") for seed in (1, 2)]
    tokens = urls.select(*url, F.explode("items").alias("token")).where(~F.col("token").startswith(_VERDICT))
    alike = tokens.groupBy("token").agg(F.count("*").alias("n"), F.sum("hash1").alias("sum1"), F.sum("hash2").alias("sum2")).where(F.col("n") >= support * urls.count())
    groups = alike.groupBy("n", "sum1", "sum2").agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {token: row["tokens"][0] for row in groups.select("tokens").collect() for token in row["tokens"]}


def mine_rules(urls: DataFrame, labels: UrlList, support: float = 0.002, confidence: float = 0.8) -> TokenRules:
    """Mine token combinations that go with a verdict from the URLs that the list covers.

    urls: column ``url``. support: least share of the labelled URLs that a rule has to fit.
    Tokens that always stand together count as one, as any of them makes the same rules. FP-growth
    then drops the tokens below the support, which can be in no rule, and combines all others,
    however deep in the URL they stand. A rule is left out if one with fewer tokens is as sure of
    the same verdict.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets = []
            for host, path in map(split_url, batch["url"].to_pylist()):
                if found := labels.match(host, path):
                    baskets.append([_VERDICT + found[1], *url_tokens(host, path)])
            yield pa.RecordBatch.from_arrays([pa.array(baskets, pa.list_(pa.string()))], ["items"])

    baskets = urls.select("url").mapInArrow(label, "items array<string>")
    together = _always_together(baskets, support)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [list(dict.fromkeys(together.get(item, item) for item in basket)) for basket in batch["items"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.list_(pa.string()))], ["items"])

    baskets = baskets.mapInArrow(merge, "items array<string>")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT) & (F.col("lift") >= 1)).collect()
    rules: dict[tuple[frozenset[str], str], TokenRule] = {}
    for row in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        rule = TokenRule(frozenset(row["antecedent"]), row["consequent"][0].removeprefix(_VERDICT), row["confidence"], row["support"])
        if not any(r.verdict == rule.verdict and r.confidence >= rule.confidence and r.tokens < rule.tokens for r in rules.values()):
            rules[rule.tokens, rule.verdict] = rule
    return TokenRules(list(rules.values()), together)


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is the longest list rule that fits and then gives the verdict; without one it is
    null and the mined rules decide. URLs that neither covers, null ones included, are allowed.
    """
    listed = UrlList(rules)
    shared = pages.sparkSession.sparkContext.broadcast((listed, mine_rules(pages, listed)))  # bounded by the support

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, mined = shared.value
        for batch in batches:
            split = [split_url(url) for url in batch["url"].to_pylist()]
            found = [listed.match(host, path) or (None, mined.judge(url_tokens(host, path))) for host, path in split]
            columns = [[h for h, _ in split], [p for _, p in split], [r for r, _ in found], [v for _, v in found]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], *[pa.array(c, pa.string()) for c in columns]], ["page_id", "host", "path", "rule", "verdict"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url")
    return rows.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
