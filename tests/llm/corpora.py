"""Small corpora to test with. All their texts are made up for the tests."""

import random
from itertools import product

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skerry.sources.tables import literal_table

SYLLABLES = {
    "north": ["sk", "ja", "rn", "öl", "vi", "th", "un", "ka"],
    "south": ["la", "mi", "ño", "re", "ci", "do", "ua", "ka"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    found score spans counts keys fingerprint node copies band pivot id leads count row_key hash
    template words tokens at label sentences rules start length ids offset shard block rank
""".split()

_EDGE_CASE_FRAGMENTS = [
    *"ab'rvelts01.,!?<|>-#(  \n\t\r\x00\x1c\x85\xa0\u3000éİΣ\u0301\u0958漢😀",
    *["<|endoftext|>", "<|startoftext|>", " the", "'re", "'ll", "ing", "  "],
]

edge_case_texts = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)
"""Strategy for texts dense in tokenizer splitting, merging and normalisation edge cases."""


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    """Generate text from three-syllable words; different seeds share almost no phrases."""
    vocabulary = [
        "".join(syllables) for syllables in product(SYLLABLES[language], repeat=3)
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with random words deleted or replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"edit{rng.randrange(3)}"]])
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def doc_table(
    spark: SparkSession, docs, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(literal_table(spark, docs, schema).coalesce(2))
