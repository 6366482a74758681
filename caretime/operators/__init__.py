"""Generic DataFrame operators, independent of the parent and household domain model."""
