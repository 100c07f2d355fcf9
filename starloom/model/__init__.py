"""The warehouse data model: the extract schema and the tables of the normalized and star layers."""
