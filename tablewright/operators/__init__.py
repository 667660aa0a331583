"""Generic DataFrame operators, independent of the product and posting domains.

All are designed for skewed data, where a single key may hold a third of the rows. To avoid sending
all rows of a key to one task, they aggregate before the shuffle or split them into bounded slices.
"""
