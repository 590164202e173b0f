"""Connected components against a union-find, whole and with links that come later."""

import random

from delayflow.llm.components import connected_components, merge_components


def roots_of(links):
    parent = {node: node for link in links for node in link}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}


def test_links_that_come_later_merge_components(spark):
    dice = random.Random(3)
    links = [tuple(dice.sample(range(60), 2)) for _ in range(45)] + [(100, n) for n in range(101, 120)]
    first, later = links[:25], links[25:] + links[:2]
    frame = [spark.createDataFrame(part, "a long, b long") for part in (first, later)]
    classes = connected_components(frame[0])
    assert {row.node: row.root for row in classes.collect()} == roots_of(first)
    merged = merge_components(classes, frame[1]).collect()
    assert len(merged) == len({row.node for row in merged})
    assert {row.node: row.root for row in merged} == roots_of(links)
