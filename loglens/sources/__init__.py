"""Readers and writers: files, JDBC databases, Kafka topics and sockets."""
