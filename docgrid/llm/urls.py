"""URL filtering with allow/block rules, falling back to naive Bayes over host and path tokens.

Names such as `bestcasinobonus` have no word delimiters, so they are first segmented by the Viterbi algorithm
under a unigram model. Word counts, token weights and rules are all tables, joined rather than held in memory.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    substring_index,
    translate,
    try_url_decode,
    when,
)

from docgrid.llm.batches import plain_words
from docgrid.llm.columns import pack_rows, unpack_rows, stage_with_keys
from docgrid.llm.vocabulary import count_words
from docgrid.operators.joins import broadcast_if_small
from docgrid.storage import stage

# Keywords for gambling, adult, pharmacy, advertising and piracy sites, one category per line.
KEYWORDS = """
    bets betting casino gambling jackpot lottery poker roulette slots
    adult erotic escort nude porn xxx
    cialis pills steroids viagra
    ads adserver clickbait popunder spam tracker
    keygen malware phishing warez
""".split()

_KEYWORD_SHARE = 1e-5
_MAX_LABEL_CHARS = 63
_UNKNOWN_LETTER_COST = log(10)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from after the first `://` up to `/`, `?` or `#`, with A-Z lowercased. The path follows it, up to
    `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles and tags from HTML. The result is approximate but sufficient for word counts."""
    return regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", " "
    )


def unigram_counts(docs: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Return word counts (word, n) for `text`. Keywords get a minimum count, even if absent from the corpus."""
    counts = stage(count_words(docs, plain_words))
    min_count = 1 + int(_KEYWORD_SHARE * (counts.agg(F.sum("n")).first()[0] or 0))
    default_counts = docs.sparkSession.range(1).select(
        explode(lit(list(keywords))), lit(min_count)
    )
    is_keyword = col("word").isin(*keywords)
    keyword_counts = (
        counts.filter(is_keyword)
        .union(default_counts)
        .groupBy("word")
        .agg(F.max("n").alias("n"))
    )
    return counts.filter(~is_keyword).union(stage(keyword_counts))


def most_likely_segmentation(
    name: str, matches: Iterable[tuple[int, int, int]], n_words: int
) -> list[str]:
    """Split a name into its most probable words, given (start, length, count) for every known word in it.

    An out-of-vocabulary substring has the probability of a word seen once, multiplied by 0.1 per letter.
    """
    word_cost = log(n_words + 1)
    matches_by_end = defaultdict(list)
    for start, length, count in matches:
        matches_by_end[start + length].append((start, word_cost - log(count)))
    best, best_oov = [(0.0, 0)], (inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[-1][0] + word_cost, end - 1))
        best_oov = cost + _UNKNOWN_LETTER_COST, start
        best.append(
            min(
                [
                    best_oov,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in matches_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return (name, words) for distinct names. Vocabulary matches are limited to the maximum DNS label length."""
    n_words = unigrams.agg(F.sum("n")).first()[0] or 0

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, matches: pa.Array) -> pa.Array:
        pairs = zip(names.to_pylist(), matches.to_pylist())
        return pa.array(
            [
                most_likely_segmentation(name, spans or (), n_words)
                for name, spans in pairs
            ],
            pa.list_(pa.string()),
        )

    names = stage_with_keys(names.select("name"))
    truncated_suffixes = regexp_extract_all(
        "name", lit(f"(?=(.{{1,{_MAX_LABEL_CHARS}}})).")
    )
    matches = (
        names.select("row_key", posexplode(truncated_suffixes).alias("start", "rest"))
        .selectExpr(
            "row_key", "start", "rest", "explode(sequence(1, length(rest))) AS n_chars"
        )
        .selectExpr("row_key", "start", "left(rest, n_chars) AS word")
        .join(unigrams, "word")
        .groupBy("row_key")
        .agg(expr("collect_list(array(start, length(word), n)) AS matches"))
    )
    return names.join(matches, "row_key", "left").select(
        "name", segment_batch("name", "matches").alias("words")
    )


def tokenize_urls(pages: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Add `host`, `path` and `tokens` to rows with a `url`. Tokens are the words of the host and path, in order."""
    host, path = host_and_path(col("url"))
    rows = stage_with_keys(pack_rows(pages, host=host, path=path))
    normalized_url = lower(
        concat_ws(" ", "host", coalesce(try_url_decode("path"), "path"))
    )
    letter_runs = regexp_extract_all(normalized_url, lit(r"\p{L}+"), 0)
    names = rows.select("row_key", posexplode(letter_runs).alias("place", "name"))
    segments = stage(segment_names(names.select("name").distinct(), unigrams))
    tokens = (
        names.join(broadcast_if_small(segments), "name")
        .groupBy("row_key")
        .agg(expr("flatten(sort_array(collect_list((place, words))).words) AS tokens"))
    )
    rows = rows.join(tokens, "row_key", "left").withColumn(
        "tokens", coalesce("tokens", array())
    )
    return unpack_rows(rows, "host", "path", "tokens")


def has_keyword(keywords: Sequence[str] = KEYWORDS) -> Column:
    """Check whether `tokens` contains a keyword.

    Serves as a weak label for unlabeled data; the model generalizes it to related words (McCallum and Nigam, 1999).
    """
    return exists("tokens", lambda token: token.isin(*keywords))


@dataclass(frozen=True)
class UrlModel:
    """Log-odds of blocking a URL: the `prior`, plus a (token, weight) table of per-occurrence contributions."""

    prior: float
    weights: DataFrame


def train_url_model(
    tokenized: DataFrame, is_blocked: Column, smoothing: float = 0.1
) -> UrlModel:
    """Train multinomial naive Bayes on the output of `tokenize_urls`, skipping rows where `is_blocked` is null."""
    examples = tokenized.select("tokens", is_blocked.alias("blocked")).dropna()
    class_counts = count_if("blocked").alias("in_blocked"), count_if(
        ~col("blocked")
    ).alias("in_allowed")
    n_blocked, n_allowed = examples.agg(*class_counts).first()
    counts = stage(
        examples.select("blocked", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(*class_counts)
    )
    weight = lit(0.0)
    if n_blocked and n_allowed:
        smoothed_blocked = col("in_blocked") + smoothing
        smoothed_allowed = col("in_allowed") + smoothing
        total_blocked, total_allowed = counts.agg(
            F.sum(smoothed_blocked), F.sum(smoothed_allowed)
        ).first()
        weight = F.log(smoothed_blocked / total_blocked) - F.log(
            smoothed_allowed / total_allowed
        )
    return UrlModel(
        log((n_blocked + 1) / (n_allowed + 1)),
        counts.select("token", weight.alias("weight")),
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (row_key, rule, ruled): each URL's best matching rule and its verdict.

    Hosts are exploded into their parent domains so that rules can be matched with an equi-join.
    """
    rules = stage(
        rules.select(
            lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
        ).dropna()
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_depth + 1)
        )
    )
    return (
        urls.select("row_key", "path", explode(array_distinct(domains)).alias("domain"))
        .join(broadcast_if_small(rules), "domain")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("domain", "prefix"))
        .groupBy("row_key")
        .agg(
            expr(
                "max_by((rule, verdict), (length(rule), length(domain), verdict)) AS best"
            )
        )
        .selectExpr("row_key", "best.rule", "best.verdict AS ruled")
    )


def classify_urls(tokenized: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add `rule`, `verdict` (allow or block) and `block_probability` to the output of `tokenize_urls`.

    A rule (host, path, verdict) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match wins; ties go to the longer host, then to block. Rules containing nulls are ignored.
    If no rule matches, the model blocks URLs with a probability above 0.5. Unknown tokens are ignored, so a
    null or malformed URL gets the prior. Duplicate rows are each classified, and other columns pass through
    unless an output column has the same name. The input is staged, so drop large columns first.
    """
    rows = stage_with_keys(pack_rows(tokenized))
    urls = rows.select("row_key", "row.host", "row.path", "row.tokens")
    evidence = (
        urls.select("row_key", explode("tokens").alias("token"))
        .join(broadcast_if_small(model.weights), "token")
        .groupBy("row_key")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = coalesce("evidence", lit(0.0)) + model.prior
    output_columns = {
        "verdict": coalesce("ruled", when(log_odds > 0, "block").otherwise("allow")),
        "block_probability": 1 / (1 + exp(-log_odds)),
    }
    joined = rows.join(evidence, "row_key", "left").join(
        _match_best_rules(urls, rules), "row_key", "left"
    )
    return unpack_rows(joined.withColumns(output_columns), "rule", *output_columns)
