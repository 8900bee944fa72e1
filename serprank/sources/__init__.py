"""Readers and writers: impression logs, feature tables, submissions and models."""

from serprank.sources.logs import (
    LABELLED_SCHEMA,
    MODEL_SCORES_SCHEMA,
    OUTCOME_COLUMNS,
    TREE_NODES_SCHEMA,
    UNLABELLED_SCHEMA,
    model_scores,
    public_log,
    ranker_trees,
    read_impressions,
    read_table,
    search_log,
    table_path,
    test_log,
)

__all__ = [
    "LABELLED_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "OUTCOME_COLUMNS",
    "TREE_NODES_SCHEMA",
    "UNLABELLED_SCHEMA",
    "model_scores",
    "public_log",
    "ranker_trees",
    "read_impressions",
    "read_table",
    "search_log",
    "table_path",
    "test_log",
]
