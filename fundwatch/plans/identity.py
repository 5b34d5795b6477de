"""Entity resolution diagnostics for links that CNPJ matching could not resolve. They never assign a ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    substr,
    substring,
    when,
)

from fundwatch.functions.text import blank_to_null, cleaned_cnpj, distinct_words
from fundwatch.operators.components import connected_components
from fundwatch.operators.joins import join_lookup
from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import with_columns_once
from fundwatch.operators.set_similarity import top_k_similar
from fundwatch.sources.scratch import checkpoint_df, materialize

# These words appear in nearly every fund name, so they do not help distinguish funds.
NAME_STOP_WORDS = ("FUNDO", "DE", "INVESTIMENTO", "IMOBILIÁRIO", "FII", "CLASSE")

# One-letter node ID prefixes that encode the identifier type.
_CLASS, _FUND, _CNPJ, _TICKER = "C", "F", "J", "T"


def find_name_candidates(
    listing: DataFrame, registry: DataFrame, threshold: float = 0.6, k: int = 3
) -> DataFrame:
    """Return the top `k` candidate classes for each listing row, ranked by token set similarity of their names."""

    def tokenize(col_name: str) -> Column:
        return sort_array(distinct_words(col_name, ignoring=NAME_STOP_WORDS)).alias(
            "words"
        )

    listing_tokens = checkpoint_df(
        listing.select("response_id", "fund_name", tokenize("fund_name"))
    )
    registry_tokens = checkpoint_df(
        registry.select(col("class_id").alias("id"), tokenize("class_name"))
    )
    top_matches = top_k_similar(
        listing_tokens, registry_tokens, threshold, k
    ).withColumnRenamed("id", "class_id")
    return (
        join_lookup(listing_tokens, top_matches, ["words"], "inner")
        .join(registry.select("class_id", "class_name"), "class_id")
        .select(
            "response_id",
            "class_id",
            "position",
            "similarity",
            "fund_name",
            "class_name",
        )
    )


def build_identity_clusters(
    registry: DataFrame, classes: DataFrame, funds: DataFrame, listing: DataFrame
) -> DataFrame:
    """Cluster classes that are transitively connected by shared fund IDs, CNPJs or tickers."""
    edge_dfs = [
        _build_edges(
            registry,
            _node_id(_CLASS, col("class_id")),
            _node_id(_FUND, col("fund_id")),
            _node_id(_CNPJ, cleaned_cnpj("class_cnpj")),
            _node_id(_CNPJ, cleaned_cnpj("fund_cnpj")),
            _node_id(_TICKER, blank_to_null("ticker")),
        ),
        _build_edges(
            classes,
            _node_id(_CLASS, col("id_registro_classe")),
            _node_id(_FUND, col("id_registro_fundo")),
            _node_id(_CNPJ, cleaned_cnpj("cnpj_classe")),
        ),
        _build_edges(
            funds,
            _node_id(_FUND, col("id_registro_fundo")),
            _node_id(_CNPJ, cleaned_cnpj("cnpj_fundo")),
        ),
        _build_edges(
            listing,
            _node_id(_CNPJ, cleaned_cnpj("cnpj")),
            _node_id(_TICKER, blank_to_null("trading_code")),
        ),
    ]
    node_type = substring("node", 1, 1)
    class_id = when(node_type == _CLASS, substr("node", lit(2)).try_cast("bigint"))
    components = connected_components(materialize(union_by_name(edge_dfs).distinct()))
    nodes = checkpoint_df(
        components.select(
            "component", node_type.alias("kind"), class_id.alias("class_id")
        )
    )
    count_cols = {"classes": _CLASS, "funds": _FUND, "cnpjs": _CNPJ, "tickers": _TICKER}
    clusters = nodes.groupBy("component").agg(
        F.min("class_id").alias("cluster_id"),
        *[
            count_if(col("kind") == prefix).alias(name)
            for name, prefix in count_cols.items()
        ],
    )
    class_nodes = nodes.dropna(subset="class_id")
    return join_lookup(class_nodes, clusters, ["component"], "inner").select(
        "class_id", "cluster_id", *count_cols
    )


def _node_id(prefix: str, identifier: Column) -> Column:
    return concat(lit(prefix), identifier.cast("string"))


def _build_edges(records: DataFrame, *identifiers: Column) -> DataFrame:
    """Build edges from each record's first non-null identifier to the others, or a self-loop if it has only one."""
    with_nodes = with_columns_once(
        records, {"nodes": array_compact(array(*identifiers))}
    )
    target_nodes = when(
        size("nodes") > 1, F.slice("nodes", 2, len(identifiers))
    ).otherwise(col("nodes"))
    return with_nodes.select(
        get("nodes", 0).alias("a"), explode(target_nodes).alias("b")
    )
