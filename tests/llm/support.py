"""Synthetic corpora and Python reference implementations of steps shared by several operators."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

_SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "po", "ré", "su", "ti"]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """
    anchor bucket cell confidence copies count digest group hash kept key label n node offset origin pack parent part
    pool s set_key signals size start target tokens votes weight
""".split()


def prose(seed, n_words=80):
    """Generate synthetic sentences that include stop words."""
    rng = random.Random(seed)
    random_words = ("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))
    tokens = [
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else word
        for word in random_words
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(tokens))


# The password, email address and phone number in these texts are fake test data.
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "𝔘nicode\u00a0stays\u2003one word\x1c\x85 É é\x00",
    prose(1),
    prose(1),
    prose(1).upper(),
    prose(1) + " more",
    f"{prose(2)}\n\n{prose(3)}\n \n{prose(2)}\n \n#*$%&|<>",
    f"𝔘 {prose(4)} password = 'made-up-one' jo@mail.invalid +1 (555) 555-0100",
    prose(5, 150_000),
    "x" * 30_000,
    "1" * 30_000,
]
EDGE_CASE_DOCUMENTS = [
    *(
        (index - 3, text, "en", ["b", "a", None, "é"][index % 4], None)
        for index, text in enumerate(_EDGE_CASE_TEXTS)
    ),
    *[(50, prose(6), None, "a", 1)] * 2,
    *[(None, prose(7), "en", "b", 1)] * 2,
    (None, None, None, None, None),
]


def with_conflicting_columns(df):
    """Add wrongly typed columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_texts_df(spark, texts):
    """Create a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def has_no_python_operators(plans):
    """Return True if none of the physical plans contains a Python, Pandas or Arrow operator."""
    return not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
