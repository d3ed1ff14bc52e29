"""DataFrame-to-DataFrame building blocks: parsers, range joins, word statistics,
rankings, event filters, KPIs, revenue and relational operators."""
