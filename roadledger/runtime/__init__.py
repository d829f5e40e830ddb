"""What every job needs of its application: the session, files, scratch space and threads."""
