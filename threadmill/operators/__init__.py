"""The forum's business rules and algorithms, implemented as DataFrame transformations."""
