"""Inputs and outputs: table loading, the delimited export reader, the
message topic (Kafka or a file-backed stand-in) and table writers."""
