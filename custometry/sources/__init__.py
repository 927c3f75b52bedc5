"""Read validated inputs and write results on a shared file system."""
