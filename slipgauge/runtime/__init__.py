"""What jobs need from the cluster: a session, its file systems and a shared folder for intermediate tables."""
