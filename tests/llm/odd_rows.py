"""Made-up texts for the corpus tests, and a check of the columns that came with them."""

LONG = " ".join(f"word{i} follows word{i * 7 % 1000}" for i in range(20_000))
PROSE = ("the quick brown fox jumps over the lazy dog while seven other animals watch from the old wooden fence and "
         "wonder why anyone would ever run that fast on a warm and quiet summer evening in the country").split()


def mine(df):
    """Whether the caller's own columns came through."""
    return all(set(row) == {"mine"} for row in df.select("key", "node", "doc", "a", "b", "digest", "size").collect())
