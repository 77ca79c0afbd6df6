"""User-defined queries stored as Spark SQL files."""
