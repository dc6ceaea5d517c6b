"""Readers and writers: snapshot tables, folders of files, stored responses and exports."""
