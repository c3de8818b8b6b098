SELECT * FROM ${member_links}
