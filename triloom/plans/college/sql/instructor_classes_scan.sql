SELECT cno, cname, credits FROM ({{taught_classes}}) WHERE tid = 'staff'
