"""Synthetic text data for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa qui ro su ta vé wo zü".split()
_STOP_WORDS = "the of and to a in is that".split()


def words(seed, n_words):
    """Generate `n_words` random words, mixing synthetic words with English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def make_sentence(seed, n_words=20):
    return " ".join(words(seed, n_words)).capitalize() + "."


def make_prose(seed, n_lines=5, n_words=20):
    return "\n".join(
        make_sentence(f"{seed}/{line_no}", n_words) for line_no in range(n_lines)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  two   words \n",
    "no break em\x85next\x1cfile",
    "ÉCOLE İstanbul ΟΔΟΣ straße é ́",
    "漢字だけの文章です。 🙂👩‍🔬 \U000e0041",
    "nul\x00byte � and ▁mark ▁▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "line\nline\n\nline\r\n",
]


def make_edge_case_rows():
    """Return edge-case texts, a very long text, duplicate texts, rows and IDs, and null IDs."""
    duplicate_text = make_prose("same")
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, make_prose("long", 1500)),
        (-5, duplicate_text),
        (2**62, duplicate_text),
        (101, make_prose("twice")),
        (101, make_prose("twice")),
        (102, make_prose("one")),
        (102, make_prose("other")),
        (None, make_prose("nameless")),
        (None, None),
    ]


def label_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
