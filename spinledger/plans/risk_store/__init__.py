"""Loading, querying and maintaining the risk store."""
