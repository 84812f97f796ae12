"""Personal data by bootstrapped contextual extraction.

Strict rules find the seeds: well-formed emails, ip addresses, card numbers and phone numbers. A caller may list more.
The words around them are patterns, such as ``call me on _``. Patterns and identifiers form a bipartite graph over the
whole corpus, which is scored in turns, after Agichtein and Gravano's Snowball: a pattern is as good as the identifiers
that it holds, and an unproven identifier as good as its best pattern. What one turn discovers supports new patterns in
the next. This finds what the rules cannot, such as national phone numbers and spelled-out addresses.

The graph has an edge per distinct pattern and identifier, so copies of a document add no evidence. It holds
hashes of the identifiers, not their values.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline_outer,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pairsieve.llm.mentions import PII_KINDS, mentions_in, redacted
from pairsieve.llm.rows import (
    document_key,
    pack_rows,
    row_udf,
    sanitize_text,
    unpack_rows,
    unpack_with_text,
)
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint, checkpoint_counted

_MENTIONS_SCHEMA = "array<struct<kind:string,start:int,end:int,is_seed:boolean,value:string,patterns:array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted to announce a kind.

    Its confidence is support / (support + conflicts + unknown_weight * unknown + 1). Support sums the confidences
    of its known identifiers of the kind, conflicts counts those that are or must be of another kind, and unknown
    the rest. It needs ``min_confidence`` and ``min_support`` distinct known identifiers. These bound the drift of
    meaning, as a discovery lends less support than a seed. The search goes on until a turn discovers nothing, unless
    the caller sets ``turns`` to limit how far a discovery may lie from the seeds.
    """

    min_confidence: float = 0.8
    min_support: int = 5
    unknown_weight: float = 0.1
    turns: int | None = None


def find_identifiers(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` to every row of ``docs``, replacing a column of that name.

    A span is a struct of ``kind, start, end, is_seed, confidence``. Places count code points and the end is
    exclusive. Spans are ordered by kind, as in ``KINDS``, and then start. Every match of the strict rules is there,
    with confidence 1. Null and empty texts have no spans, a very long text is searched whole, repeated rows have equal
    spans, ids may be null or repeated, and an empty table gives no rows.

    ``listed`` may hold any number of further seeds as ``kind, value``, such as the national phone numbers of a customer
    table. They count where a text spells them alike, ignoring case, and in a shape that the kind can have. Their spans
    have confidence 1, but ``is_seed`` marks only the rules' matches. Rows with a null or another kind are ignored.
    """
    return unpack_rows(
        _with_spans(docs, settings, listed), spans=coalesce("spans", array())
    )


def redact_identifiers(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Every row and column of ``docs``, with a tag such as ``[PHONE]`` in place of what ``find_identifiers`` finds.

    Texts without a span, null ones included, stay as they are.
    """
    has_spans = col("spans").isNotNull()
    text = col("row.text")
    with_tags = row_udf(redacted, "string")(
        when(has_spans, sanitize_text("row.text")), "spans"
    )
    return unpack_with_text(
        _with_spans(docs, settings, listed), coalesce(with_tags, text)
    )


def _with_spans(
    docs: DataFrame, settings: BootstrapConfig, listed: DataFrame | None
) -> DataFrame:
    found = docs.select(
        document_key().alias("key"),
        row_udf(mentions_in, _MENTIONS_SCHEMA)(sanitize_text()).alias("mentions"),
    )
    # An inner generator would put a filter on the list below it, and with that a second search of every text.
    found = found.select("key", inline_outer("mentions")).filter("kind IS NOT NULL")
    mentions = checkpoint(
        found.withColumn("identifier", xxhash64("value")).drop("value")
    )

    known = _bootstrap_identifiers(mentions, _build_seeds(mentions, listed), settings)
    is_known = col("is_seed") | (col("kind") == col("known_kind"))
    spans = known.join(mentions.drop("patterns"), "identifier", "key").filter(is_known)
    span = struct("kind", "start", "end", "is_seed", "confidence").alias("span")
    ordered = sort_array(
        collect_set(struct(array_position(lit(list(PII_KINDS)), col("kind")), span))
    )
    per_document = Lookup(spans.groupBy("key").agg(ordered["span"].alias("spans")))
    return per_document.join(pack_rows(docs, key=document_key()), "key", "key", "left")


def _build_seeds(mentions: DataFrame, listed: DataFrame | None) -> DataFrame:
    """``identifier, known_kind`` of what the rules prove and what is listed. Where they differ, the rules win."""
    seeds = mentions.filter("is_seed").select(
        "identifier", "kind", col("kind").alias("proven_kind")
    )
    if listed is not None:
        usable = listed.filter(col("kind").isin(*PII_KINDS) & col("value").isNotNull())
        seeds = seeds.union(
            usable.select(xxhash64(lower(sanitize_text("value"))), "kind", lit(None))
        )
    return seeds.groupBy("identifier").agg(
        coalesce(F.min("proven_kind"), F.min("kind")).alias("known_kind")
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> Lookup:
    """``identifier, known_kind, confidence`` of the seeds and of all that patterns discover from them."""
    known = Lookup(seeds.withColumn("confidence", lit(1.0)))
    graph = _build_pattern_graph(mentions, settings.min_support)
    for _ in itertools.islice(itertools.count(), settings.turns):
        edges = known.join(graph, "identifier", "claim", "left")
        trusted = Lookup(_select_trusted_claims(edges, settings))
        if not trusted.size:
            break
        offers = trusted.join(
            edges.filter("known_kind IS NULL").select("claim", "identifier"),
            "claim",
            "identifier",
        )
        best = offers.groupBy("identifier").agg(
            F.max(struct("confidence", "claim.kind")).alias("best")
        )
        discovered, count = checkpoint_counted(
            best.select("identifier", "best.kind", "best.confidence")
        )
        if not count:
            break
        known = Lookup(known.table.union(discovered))
    return known


def _build_pattern_graph(mentions: DataFrame, min_support: int) -> DataFrame:
    """The edges from a ``claim``, that a pattern announces a kind, to each ``identifier`` that could bear it out.

    ``pattern_size`` counts the pattern's identifiers of any kind. A pattern with no more than ``min_support`` has
    nothing left to discover once it is trusted, so it is left out.
    """
    uses = mentions.select(explode("patterns").alias("pattern"), "identifier", "kind")
    edges = checkpoint(
        uses.groupBy("pattern", "identifier").agg(collect_set("kind").alias("kinds"))
    )
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("pattern_size"))
    useful = Lookup(sizes.filter(col("pattern_size") > min_support), "pattern_size")
    edges = useful.join(edges, "pattern", "identifier", load="pattern_size").withColumn(
        "kind", explode("kinds")
    )
    return edges.select(
        struct("pattern", "kind").alias("claim"), "identifier", "pattern_size"
    )


def _select_trusted_claims(edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    agrees = col("known_kind") == col("claim.kind")
    claims = edges.groupBy("claim", "pattern_size").agg(
        F.sum(when(agrees, col("confidence").cast("decimal(10,9)")))
        .cast("double")
        .alias("support"),
        count_if(agrees).alias("supporters"),
        count_if(col("known_kind").isNull()).alias("unknown"),
    )
    conflicts = col("pattern_size") - col("supporters") - col("unknown")
    confidence = col("support") / (
        col("support") + conflicts + settings.unknown_weight * col("unknown") + 1
    )
    is_trusted = (col("supporters") >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    return claims.filter(is_trusted).select("claim", confidence.alias("confidence"))
