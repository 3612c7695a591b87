"""Writers: text, pairs, JSON, CSV, per-record files, merged Avro and JDBC."""
