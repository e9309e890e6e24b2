"""Readers and writers: raw CSV lines, delimited text, the keyed flight table,
catalog tables and the delivery landing folder for streams."""
