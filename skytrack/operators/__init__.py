"""DataFrame -> DataFrame building blocks: filters, connection joins, de-duplication,
period series, ranking, genre crediting and iterative graph steps."""
