"""Column expressions: portable hashes, tokenizers, text classes and date parsers. All run on the JVM."""
