"""Business logic for address, parcel and sale records: DataFrame transformations with no table I/O."""
