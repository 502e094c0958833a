"""Generic DataFrame transformations, independent of the business data model."""
