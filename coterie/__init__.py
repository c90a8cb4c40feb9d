"""Detect, score and maintain communities in large undirected graphs with PySpark."""

import sys

from pyspark import cloudpickle

from coterie.functions.objective import community_density, community_modularity
from coterie.operators.bridges import weak_links
from coterie.operators.components import connected_components
from coterie.operators.graph import (
    adjacency_lists,
    degrees,
    graph_summary,
    simplify,
    symmetrize,
)
from coterie.operators.joins import GroupTooLargeError
from coterie.operators.merges import (
    apply_merges,
    merge_candidates,
    merge_gains,
    select_merges,
)
from coterie.operators.neighborhoods import ego_circles, structural_communities
from coterie.operators.partition import (
    align_partition,
    canonical_labels,
    community_graph,
    community_members,
    flatten_communities,
    singleton_partition,
    vertex_community_links,
)
from coterie.operators.parts import adjacency_parts, community_parts
from coterie.operators.quality import community_stats, partition_quality
from coterie.plans.merging import cut_hierarchy, detect_communities, merge_round
from coterie.plans.search import Detection
from coterie.session import build_session
from coterie.settings import Settings
from coterie.sources.community_files import read_communities, write_communities
from coterie.sources.edge_files import read_edge_list, write_edge_list
from coterie.sources.lines import InvalidLineError
from coterie.sources.planted import planted_graphs

__all__ = [
    "Detection",
    "GroupTooLargeError",
    "InvalidLineError",
    "Settings",
    "adjacency_lists",
    "adjacency_parts",
    "align_partition",
    "apply_merges",
    "build_session",
    "canonical_labels",
    "community_density",
    "community_graph",
    "community_members",
    "community_modularity",
    "community_parts",
    "community_stats",
    "connected_components",
    "cut_hierarchy",
    "degrees",
    "detect_communities",
    "ego_circles",
    "flatten_communities",
    "graph_summary",
    "merge_candidates",
    "merge_gains",
    "merge_round",
    "partition_quality",
    "planted_graphs",
    "read_communities",
    "read_edge_list",
    "select_merges",
    "simplify",
    "singleton_partition",
    "structural_communities",
    "symmetrize",
    "vertex_community_links",
    "weak_links",
    "write_communities",
    "write_edge_list",
]

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
