"""Primary key, foreign key and business rule checks on the four mart tables."""
