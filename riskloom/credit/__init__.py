"""Credit business logic, implemented as DataFrame transformations."""
