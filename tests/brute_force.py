"""Slow, sequential reference implementations in exact fractions, used as test oracles.

They share no code with the library. Gains are always computed as the difference of two scores.
"""

import hashlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction

MILLIONTH = Fraction(1, 10**6)


def canonicalize_labels(labels):
    """Relabel each community with its smallest member; a ``None`` label becomes a singleton."""
    canonical = {}
    return {
        v: v if labels[v] is None else canonical.setdefault(labels[v], v)
        for v in sorted(labels)
    }


def align_labels(edges, labels=None):
    return canonicalize_labels(
        {v: (labels or {}).get(v) for edge in edges for v in edge}
    )


def groups(assignment):
    members = defaultdict(list)
    for vertex, community in sorted(assignment.items()):
        members[community].append(vertex)
    return sorted(members.values())


def neighbors(edges):
    adjacency = {v: set() for edge in edges for v in edge}
    for u, v in edges:
        if u != v:
            adjacency[u].add(v)
            adjacency[v].add(u)
    return adjacency


def density(size, internal_edges):
    return (
        Fraction(2 * internal_edges, size * (size - 1)) if size > 1 else Fraction(size)
    )


class Scores:
    """Aggregates and scores of a partition. A community is ``(size, internal edges, degree sum)``."""

    def __init__(self, edges, assignment, as_written=False):
        self.m, self.n = len(edges), len(assignment)
        internal_edges, degree = Counter(), Counter()
        self.between = Counter()
        for u, v in edges:
            a, b = sorted((assignment[u], assignment[v]))
            degree.update((a, b))
            if a == b:
                internal_edges[a] += 1
            else:
                self.between[a, b] += 1
        self.communities = {
            c: (
                size,
                internal_edges[c],
                4 * internal_edges[c] if as_written else degree[c],
            )
            for c, size in Counter(assignment.values()).items()
        }
        self.count, self.modularity, self.total_density = self._sums(
            self.communities.values()
        )
        self.regularization = self._regularization(self.total_density, self.count)
        self.q = self.modularity + self.regularization

    def _sums(self, communities):
        numerator = sum(4 * self.m * e - t * t for _, e, t in communities)
        total_density = sum(density(n, e) for n, e, _ in communities)
        return (
            sum(n > 0 for n, _, _ in communities),
            Fraction(numerator, 4 * self.m**2),
            total_density,
        )

    def _regularization(self, total_density, count):
        return (total_density / count - Fraction(count, self.n)) / 2

    def gain(self, before, after):
        """Return the change in Q from replacing the ``before`` communities with ``after``."""
        count_delta, modularity_delta, density_delta = (
            x - y for x, y in zip(self._sums(after), self._sums(before))
        )
        regularization = self._regularization(
            self.total_density + density_delta, self.count + count_delta
        )
        return modularity_delta + regularization - self.regularization


def merge_gains(scores):
    gains = {}
    for (a, b), links in scores.between.items():
        x = scores.communities[a]
        y = scores.communities[b]
        gains[a, b] = scores.gain(
            [x, y], [(x[0] + y[0], x[1] + y[1] + links, x[2] + y[2])]
        )
    return gains


def move_gains(edges, assignment, scores):
    links = defaultdict(Counter)
    self_loops = Counter(u for u, v in edges if u == v)
    for u, v in edges:
        if u != v:
            links[u][assignment[v]] += 1
            links[v][assignment[u]] += 1
    gains = {}
    for v, counts in links.items():
        source = assignment[v]
        degree = counts.total() + 2 * self_loops[v]
        x = scores.communities[source]
        source_after = (x[0] - 1, x[1] - counts[source] - self_loops[v], x[2] - degree)
        for target in counts.keys() - {source}:
            y = scores.communities[target]
            target_after = (
                y[0] + 1,
                y[1] + counts[target] + self_loops[v],
                y[2] + degree,
            )
            gains[v, target] = scores.gain([x, y], [source_after, target_after])
    return gains


def rank_by_gain(gains, threshold=MILLIONTH, hashed=False):
    def sort_key(key):
        return (
            -gains[key],
            hashlib.md5(b"%d:%d" % key).hexdigest() if hashed else "",
            key,
        )

    return sorted((key for key in gains if gains[key] > threshold), key=sort_key)


def greedy_match(candidates, get_endpoints=lambda pair: pair):
    matched, selected = set(), []
    for candidate in candidates:
        if not matched & set(get_endpoints(candidate)):
            matched |= set(get_endpoints(candidate))
            selected.append(candidate)
    return selected


def best_moves(gains, threshold=MILLIONTH, hashed=False):
    best = {}
    for vertex, target in rank_by_gain(gains, threshold, hashed):
        best.setdefault(vertex, target)
    return list(best.items())


def select_moves(candidates, assignment):
    return greedy_match(candidates, lambda move: (assignment[move[0]], move[1]))


@dataclass
class SearchResult:
    assignment: dict
    history: list
    kept_rounds: int = 0
    merges: list = field(default_factory=list)

    @property
    def scores(self):
        return self.history[self.kept_rounds]


def search(
    edges,
    moves=False,
    labels=None,
    threshold=MILLIONTH,
    max_rounds=None,
    as_written=False,
    hashed=False,
):
    """Merge communities, or move vertices, until Q stops improving."""
    initial = align_labels(edges, labels)
    result = SearchResult(initial, [Scores(edges, initial, as_written)])
    while result.kept_rounds != max_rounds:
        current, pairs = result.assignment, []
        if moves:
            candidates = best_moves(
                move_gains(edges, current, result.scores), threshold, hashed
            )
            updated = canonicalize_labels(
                current | dict(select_moves(candidates, current))
            )
        else:
            pairs = greedy_match(
                rank_by_gain(merge_gains(result.scores), threshold, hashed)
            )
            merge_targets = {b: a for a, b in pairs}
            updated = {v: merge_targets.get(c, c) for v, c in current.items()}
        result.history.append(Scores(edges, updated, as_written))
        delta_q = result.history[-1].q - result.scores.q
        if delta_q > 0:
            result.assignment, result.kept_rounds = updated, result.kept_rounds + 1
            result.merges += [
                (result.kept_rounds, a, b, result.scores.communities[a][0])
                for a, b in pairs
            ]
        if delta_q <= 0 or delta_q < threshold:
            break
    return result


def components(edges, ids=()):
    adjacency = {v: set() for v in ids} | neighbors(edges)
    component_of = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            vertex = stack.pop()
            if vertex not in component_of:
                component_of[vertex] = root
                stack.extend(adjacency[vertex])
    return component_of


def intra_community_edges(edges, assignment):
    return [(u, v) for u, v in edges if assignment[u] == assignment[v]]


def core_numbers(edges):
    adjacency, coreness, k = neighbors(edges), {}, 0
    remaining = set(adjacency)
    while remaining:
        while low_degree := {
            v for v in remaining if len(adjacency[v] & remaining) <= k
        }:
            coreness |= dict.fromkeys(low_degree, k)
            remaining -= low_degree
        k += 1
    return coreness


def louvain(edges):
    """Run the sequential multilevel Louvain method, visiting vertices in ascending order."""
    assignment = align_labels(edges)
    while True:
        links, degree = defaultdict(Counter), Counter()
        for u, v in edges:
            a, b = assignment[u], assignment[v]
            degree.update((a, b))
            if a != b:
                links[a][b] += 1
                links[b][a] += 1
        community_of, volume, moved = {v: v for v in degree}, dict(degree), True
        while moved:
            moved = False
            for v in sorted(degree):
                community_links = Counter({community_of[v]: 0})
                for neighbor, count in links[v].items():
                    community_links[community_of[neighbor]] += count
                volume[community_of[v]] -= degree[v]
                scores = {
                    c: 2 * len(edges) * k - degree[v] * volume[c]
                    for c, k in community_links.items()
                }
                best = max(scores, key=scores.get)
                moved |= best != community_of[v]
                community_of[v] = best
                volume[best] += degree[v]
        if len(set(community_of.values())) == len(community_of):
            return canonicalize_labels(assignment)
        assignment = {v: community_of[c] for v, c in assignment.items()}
