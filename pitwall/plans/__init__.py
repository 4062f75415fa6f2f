"""Jobs and queries over the feeds, each a Spark plan built from DataFrame/SQL operators."""
