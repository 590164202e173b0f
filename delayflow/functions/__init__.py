"""Column expressions: wire codecs, id parsing, label bounds, features and the repeatable split."""
