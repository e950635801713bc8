"""DataFrame -> DataFrame operators of the entity-resolution workload."""
