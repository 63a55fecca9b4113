"""Synthetic text generation and brute-force reference implementations shared by the tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "u", "é")
]
SHORT_WORDS = ["the", "of", "and", "to", "in", "is", "it", "as"]


class Writer(random.Random):
    """A seeded generator of synthetic text."""

    def word(self) -> str:
        if self.random() < 0.3:
            return self.choice(SHORT_WORDS)
        return "".join(self.choices(SYLLABLES, k=self.randint(2, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def sentence(self) -> str:
        return self.words(self.randint(6, 14)).capitalize() + "."

    def paragraph(self, sentences: int = 4) -> str:
        return " ".join(self.sentence() for _ in range(sentences))

    def document(self, paragraphs: int = 3) -> str:
        return "\n".join(self.paragraph() for _ in range(paragraphs))

    def edited(self, text: str, edits: int = 1) -> str:
        """Return the text with ``edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.sample(range(len(words)), edits):
            words[index] = self.word()
        return " ".join(words)


def create_documents_df(spark, texts: Iterable[str | None]):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by doc_id, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_brute_force(
    items: Sequence, is_match: Callable[[object, object], bool]
) -> list[int]:
    """Cluster items by comparing all pairs, labeling each with the lowest index in its connected component."""
    indices = range(len(items))
    edges = (
        (i, j) for i, j in combinations(indices, 2) if is_match(items[i], items[j])
    )
    return list(find_connected_components(indices, edges).values())


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
